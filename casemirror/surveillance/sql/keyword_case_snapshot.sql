WITH matched AS (
    SELECT c.* REPLACE (coalesce(c.case_num, c.c_case_num) AS case_num),
           unnest(CASE WHEN len(c.race_codes) > 0 THEN c.race_codes ELSE [NULL] END) AS race_code
    FROM cases c JOIN death_certificates d ON d.id = c.certificate_id
    WHERE d.cause_hold_other ILIKE '%cov%' AND d.cause_hold_other ILIKE '%vac%'
)
SELECT m.case_num, n.last_name, n.first_name, n.middle_name, m.age_years, m.birth_date, m.death_date,
       (SELECT description FROM code_items WHERE id = m.gender_id) AS gender,
       r.description AS race,
       (SELECT description FROM code_items WHERE id = m.ethnicity_id) AS ethnicity,
       l.death_cause, m.synopsis, m.narrative_det,
       CASE WHEN NOT EXISTS (
           FROM matched p
           WHERE p.case_num IS NOT DISTINCT FROM m.case_num AND coalesce(p.entered_date <= DATE '2021-12-15', true)
       ) THEN 1 END AS is_new
FROM matched m
LEFT JOIN person_names n ON n.id = m.name_id
LEFT JOIN code_items r ON r.code = m.race_code
LEFT JOIN death_causes l ON l.certificate_id = m.certificate_id
