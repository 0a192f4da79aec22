WITH watches(watch, first_term, second_term) AS (
    VALUES ('vaccine', 'cov', 'vac'), ('smoked_drugs', 'foil', 'straw'), ('fake_pills', 'blue', 'tablet'),
           ('fentanyl_stimulant', 'fentanyl', 'amphetamine')
), texts AS (
    SELECT c.id, unnest(['synopsis', 'narrative_det', 'scene_description', 'cause_hold_other', 'how_injury']) AS place,
           unnest([synopsis, narrative_det, scene_description, cause_hold_other, how_injury]) AS body
    FROM cases c LEFT JOIN death_certificates d ON d.id = c.certificate_id
    UNION ALL
    SELECT c.id, 'death_cause', death_cause FROM cases c JOIN death_causes USING (certificate_id)
)
SELECT watch, id AS case_id, coalesce(case_num, c_case_num) AS case_num,
       string_agg(DISTINCT place, ',' ORDER BY place) AS matched_in, count(*) AS matching_texts
FROM texts
JOIN watches ON contains(lower(body), first_term) AND contains(lower(body), second_term)
JOIN cases USING (id)
GROUP BY 1, 2, 3
