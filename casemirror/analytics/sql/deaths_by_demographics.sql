WITH categories(id, dimension, category) AS (
    SELECT c.id, 'gender', description FROM cases c JOIN code_items i ON i.id = c.gender_id
    UNION SELECT c.id, 'ethnicity', description FROM cases c JOIN code_items i ON i.id = c.ethnicity_id
    UNION SELECT c.id, 'housing', description FROM cases c JOIN code_items i ON i.id = c.homeless_id
    UNION SELECT c.id, 'race', description FROM cases c JOIN code_items i ON list_contains(c.race_codes, i.code)
    UNION SELECT id, 'age', concat(youngest, '-', oldest)
          FROM cases JOIN (VALUES (0, 17), (18, 34), (35, 54), (55, 74), (75, 120)) bands(youngest, oldest)
          ON age_years BETWEEN youngest AND oldest
)
SELECT year(death_date)::INT AS death_year, c.dimension, coalesce(category, 'Unknown') AS category,
       count(*) AS deaths, count(*) FILTER (drug_related) AS overdose_deaths
FROM (SELECT *, unnest(['gender', 'ethnicity', 'housing', 'age', 'race']) AS dimension FROM cases) c
LEFT JOIN categories k ON k.id = c.id AND k.dimension = c.dimension AND k.category IS NOT NULL
LEFT JOIN death_certificates d ON d.id = c.certificate_id
WHERE death_date IS NOT NULL
GROUP BY 1, 2, 3
