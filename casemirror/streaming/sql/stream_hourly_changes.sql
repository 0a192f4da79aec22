SELECT lower(table_name) AS table_name, date_trunc('hour', dte) AS hour_start, count(DISTINCT id) AS changes,
       count(DISTINCT id) FILTER (case_number IS NULL) AS without_case
FROM audits
WHERE dte IS NOT NULL
GROUP BY 1, 2
