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
SELECT * FROM slots
