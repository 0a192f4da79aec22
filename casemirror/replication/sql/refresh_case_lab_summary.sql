WITH lookback AS (
    SELECT date_trunc('hour', max(copy_datetime)) - INTERVAL 11 HOUR AS cutoff
    FROM copy_log
    WHERE lower(table_name) = 'tox_results' AND copy_rows > 0
), changed AS (
    SELECT table_id AS id
    FROM audits
    WHERE lower(table_name) = 'tox_results' AND dte >= (SELECT cutoff FROM lookback)
), both_sides AS (
    SELECT *, true AS refreshed FROM tox_results
    UNION ALL
    SELECT *, false FROM tox_results_copy
), affected AS (
    SELECT case_id
    FROM both_sides
    WHERE case_id IS NOT NULL AND (id IN (FROM changed) OR (SELECT cutoff FROM lookback) IS NULL)
)
SELECT case_id, count(*) AS results, count(DISTINCT lower(trim(analyte, ' '))) AS analytes,
       max(entered_date) AS last_entered, refreshed
FROM both_sides
WHERE NOT is_deleted AND case_id IS NOT NULL AND refreshed = (case_id IN (FROM affected))
GROUP BY case_id, refreshed
