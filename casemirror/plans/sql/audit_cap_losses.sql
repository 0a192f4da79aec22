WITH cutoffs AS (
    SELECT to_table, from_table, date_trunc('hour', max(copy_datetime)) - INTERVAL 11 HOUR AS cutoff
    FROM table_list JOIN copy_log ON lower(table_name) = lower(to_table)
    WHERE from_schema = 'dbo' AND copy_rows > 0
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY dte DESC NULLS LAST, id DESC) AS place
    FROM (SELECT DISTINCT * FROM audits WHERE table_name IS NOT NULL)
)
SELECT to_table, row_cap, count(DISTINCT table_id) AS changed_ids,
       count(DISTINCT table_id) FILTER (place <= row_cap) AS seen_ids, changed_ids - seen_ids AS lost_ids
FROM (SELECT *, unnest([500, 5000, 50000]) AS row_cap FROM cutoffs)
LEFT JOIN ranked ON lower(table_name) = lower(from_table) AND dte >= cutoff
GROUP BY 1, 2
