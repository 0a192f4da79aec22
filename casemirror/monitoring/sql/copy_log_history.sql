WITH entries AS (
    SELECT lower(table_name) AS table_name, copy_datetime::DATE AS copy_date, copy_rows FROM copy_log
)
SELECT table_name, copy_date, count(*) FILTER (copy_rows >= 0) AS loads, count(*) FILTER (copy_rows = 0) AS empty_loads,
       sum(greatest(copy_rows, 0))::BIGINT AS rows_loaded, sum(greatest(-copy_rows, 0))::BIGINT AS rows_deleted,
       (sum(sum(copy_rows)) OVER (PARTITION BY table_name ORDER BY copy_date))::BIGINT AS balance
FROM entries
GROUP BY 1, 2
