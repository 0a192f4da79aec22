WITH marked AS (
    SELECT *, max(dte) OVER (ORDER BY id) AS high_mark FROM (SELECT DISTINCT * FROM audits WHERE dte IS NOT NULL)
)
SELECT lower(table_name) AS table_name, count(*) AS audit_rows, count(*) FILTER (dte < high_mark) AS late_rows,
       count(*) FILTER (dte < date_trunc('hour', high_mark) - INTERVAL 11 HOUR) AS beyond_lookback,
       max(date_diff('microsecond', dte, high_mark)) / 3.6e9 AS max_hours_late
FROM marked
GROUP BY 1
