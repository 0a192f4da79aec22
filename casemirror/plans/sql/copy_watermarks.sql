WITH loads AS (
    SELECT to_table,
           (SELECT max(copy_datetime) FROM copy_log WHERE lower(table_name) = lower(to_table) AND copy_rows > 0) AS last_copy
    FROM table_list
)
SELECT to_table, last_copy, date_trunc('hour', last_copy) - INTERVAL 11 HOUR AS cutoff,
       date_diff('microsecond', last_copy, TIMESTAMP '2022-09-01 06:00:00') / 3.6e9 AS hours_since,
       date_diff('hour', last_copy, TIMESTAMP '2022-09-01 06:00:00') AS hour_boundaries,
       strftime(last_copy, '%m/%d/%Y %H:%M:%S') AS last_copy_text
FROM loads
