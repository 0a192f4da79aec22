WITH immediate AS (
    SELECT certificate_id, arg_min(lower(trim(death_cause, ' ')), id) AS death_cause
    FROM death_causes
    WHERE trim(death_cause, ' ') <> ''
    GROUP BY 1
), counts AS (
    SELECT year(death_date)::INT AS death_year, m.description AS manner, death_cause, count(*) AS deaths
    FROM cases c JOIN immediate USING (certificate_id) LEFT JOIN code_items m ON m.id = c.manner_id
    WHERE death_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT death_year, manner,
       (row_number() OVER (PARTITION BY death_year, manner ORDER BY deaths DESC, death_cause))::INT AS cause_rank,
       death_cause, deaths, deaths / sum(deaths) OVER (PARTITION BY death_year, manner) AS death_share
FROM counts
QUALIFY cause_rank <= 10
