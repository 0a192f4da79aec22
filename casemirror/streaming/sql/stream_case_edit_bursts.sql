WITH gaps AS (
    SELECT *, dte > lag(dte) OVER (PARTITION BY case_number ORDER BY dte) + INTERVAL 6 HOUR AS opens
    FROM (SELECT DISTINCT * FROM audits WHERE case_number IS NOT NULL AND dte IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY case_number ORDER BY dte) AS burst FROM gaps
)
SELECT case_number, min(dte) AS burst_start, max(dte) AS burst_end, count(*) AS changes
FROM numbered
GROUP BY case_number, burst
