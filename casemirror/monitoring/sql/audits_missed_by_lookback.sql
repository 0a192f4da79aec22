WITH written AS (
    SELECT date_diff('hour', dte, max(dte) OVER (ORDER BY id)) AS hours_behind
    FROM (SELECT DISTINCT id, dte FROM audits WHERE dte IS NOT NULL)
)
SELECT hours, count(*) AS audit_rows, count(*) FILTER (hours_behind >= hours) AS worst_case_rows,
    worst_case_rows / audit_rows AS worst_case_share
FROM (SELECT hours_behind, unnest([1, 3, 6, 12, 24, 48, 168, 720, 2160]) AS hours FROM written)
GROUP BY hours
