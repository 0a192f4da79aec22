WITH RECURSIVE lines AS (
    SELECT certificate_id, death_cause, row_number() OVER (PARTITION BY certificate_id ORDER BY id) AS line
    FROM death_causes
    WHERE certificate_id IS NOT NULL
), placed AS (
    SELECT certificate_id, line, death_cause, 0 AS used FROM lines WHERE line = 1
    UNION ALL
    SELECT n.certificate_id, n.line, n.death_cause, p.used + (p.death_cause IS NOT NULL OR p.used % 4 = 3)::INT
    FROM placed p
    JOIN lines n ON n.certificate_id = p.certificate_id AND n.line = p.line + 1
), slots AS (
    SELECT certificate_id, (used // 4 + 1)::INT AS slot_row,
           max(death_cause) FILTER (used % 4 = 0) AS cause_a, max(death_cause) FILTER (used % 4 = 1) AS cause_b,
           max(death_cause) FILTER (used % 4 = 2) AS cause_c, max(death_cause) FILTER (used % 4 = 3) AS cause_d
    FROM placed
    GROUP BY 1, 2
)
SELECT c.case_num, s.cause_a, s.cause_b, s.cause_c, s.cause_d, d.other_cause AS cause_other,
       (SELECT description FROM code_items WHERE id = d.cause_of_hold_id) AS pending_reason,
       d.how_injury AS injury_description,
       (SELECT description FROM code_items WHERE id = d.heroin_related_id) AS heroin_related,
       (SELECT description FROM code_items WHERE id = c.manner_id) AS manner,
       (SELECT description FROM code_items WHERE id = c.sub_manner_id) AS sub_manner,
       d.drug_related AS probable_od,
       (SELECT complete_name FROM person_names WHERE id = c.pathologist_id) AS pathologist,
       (SELECT complete_name FROM person_names WHERE id = c.assistant_id) AS assistant,
       signer.complete_name AS signed_by,
       unnest(CASE WHEN len(signer.categories) > 0 THEN signer.categories ELSE [NULL] END) AS signed_by_category
FROM cases c
LEFT JOIN death_certificates d ON d.id = c.certificate_id
LEFT JOIN slots s ON s.certificate_id = d.id
LEFT JOIN person_names signer ON signer.id = d.signed_by_id
WHERE left(c.case_num, 2) IN ('18', '19', '20', '21')
