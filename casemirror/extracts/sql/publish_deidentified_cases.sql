WITH described AS (
    SELECT coalesce(year(c.death_date)::VARCHAR, 'Unknown') AS death_year,
           CASE WHEN c.age_years BETWEEN 0 AND 17 THEN '0-17' WHEN c.age_years BETWEEN 18 AND 34 THEN '18-34'
                WHEN c.age_years BETWEEN 35 AND 54 THEN '35-54' WHEN c.age_years BETWEEN 55 AND 74 THEN '55-74'
                WHEN c.age_years BETWEEN 75 AND 120 THEN '75-120' ELSE 'Unknown' END AS age_band,
           coalesce(nullif(g.description, ''), 'Unknown') AS gender,
           coalesce(nullif(lower(trim(a.county, ' ')), ''), 'Unknown') AS county,
           m.description AS manner, d.drug_related
    FROM cases c
    LEFT JOIN addresses a ON a.id = c.home_address_id
    LEFT JOIN death_certificates d ON d.id = c.certificate_id
    LEFT JOIN code_items g ON g.id = c.gender_id
    LEFT JOIN code_items m ON m.id = c.manner_id
), level_0 AS (
    SELECT *, 0 AS hidden_traits, count(*) OVER (PARTITION BY death_year, age_band, gender, county) AS size
    FROM described
), level_1 AS (
    SELECT * REPLACE (NULL AS county, 1 AS hidden_traits,
                      count(*) OVER (PARTITION BY death_year, age_band, gender) AS size)
    FROM level_0 WHERE size < 10
), level_2 AS (
    SELECT * REPLACE (NULL AS gender, 2 AS hidden_traits, count(*) OVER (PARTITION BY death_year, age_band) AS size)
    FROM level_1 WHERE size < 10
), level_3 AS (
    SELECT * REPLACE (NULL AS age_band, 3 AS hidden_traits, count(*) OVER (PARTITION BY death_year) AS size)
    FROM level_2 WHERE size < 10
)
SELECT death_year, age_band, gender, county, hidden_traits, manner, drug_related
FROM (FROM level_0 UNION ALL FROM level_1 UNION ALL FROM level_2 UNION ALL FROM level_3)
WHERE size >= 10
