WITH clean AS (
    SELECT id, case_id, entered_date, entered_time,
           regexp_replace(COLUMNS('^(test_name|analyte|result_text|units|specimen|qualitative_result)$'),
                          '[\r\n\t’]', ';', 'g'),
           range_id, regexp_replace(COLUMNS('^(range_text|notes)$'), '[\r\n\t’]', ';', 'g'), is_deleted
    FROM tox_results
), lookback AS (
    SELECT date_trunc('hour', max(copy_datetime)) - INTERVAL 11 HOUR AS cutoff
    FROM copy_log
    WHERE lower(table_name) = 'tox_results' AND copy_rows > 0
), changed AS (
    SELECT table_id AS id
    FROM audits
    WHERE lower(table_name) = 'tox_results' AND dte >= (SELECT cutoff FROM lookback)
)
FROM tox_results_copy ANTI JOIN changed USING (id) WHERE (SELECT cutoff FROM lookback) IS NOT NULL
UNION ALL
FROM clean WHERE id IN (FROM changed) OR (SELECT cutoff FROM lookback) IS NULL
