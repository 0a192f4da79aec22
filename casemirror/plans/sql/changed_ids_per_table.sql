WITH cutoffs AS (
    SELECT to_table, from_table, date_trunc('hour', max(copy_datetime)) - INTERVAL 11 HOUR AS cutoff
    FROM table_list JOIN copy_log ON lower(table_name) = lower(to_table)
    WHERE from_schema = 'dbo' AND copy_rows > 0
    GROUP BY 1, 2
)
SELECT to_table, table_id, count(DISTINCT id) AS changes, max(dte) AS last_change
FROM cutoffs JOIN audits ON lower(table_name) = lower(from_table) AND dte >= cutoff
WHERE table_id IS NOT NULL
GROUP BY 1, 2
