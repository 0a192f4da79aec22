WITH lookback AS (
    SELECT date_trunc('hour', max(copy_datetime)) - INTERVAL 11 HOUR AS cutoff
    FROM copy_log
    WHERE lower(table_name) = 'tox_results' AND copy_rows > 0
)
SELECT id AS case_id, case_num, coalesce(modified_at >= cutoff, false) AS by_parent_time,
       EXISTS (FROM audits WHERE case_number = case_num AND dte >= cutoff) AS by_case_number
FROM cases, lookback
WHERE modified_at >= cutoff OR EXISTS (FROM audits WHERE case_number = case_num AND dte >= cutoff)
