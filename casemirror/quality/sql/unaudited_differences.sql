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
), problems AS (
    SELECT coalesce(s.id, t.id) AS id,
           CASE WHEN count(t.id) = 0 THEN 'missing' WHEN count(s.id) = 0 THEN 'surplus' WHEN count(*) > 1 THEN 'repeated'
                WHEN bool_or(s IS DISTINCT FROM t) THEN 'stale' END AS problem
    FROM clean s FULL JOIN (FROM tox_results_copy WHERE id IS NOT NULL) t ON t.id = s.id
    GROUP BY 1
), audited AS (
    SELECT table_id AS id, max(dte) AS last_audit FROM audits WHERE lower(table_name) = 'tox_results' GROUP BY 1
)
SELECT id, problem, last_audit
FROM problems LEFT JOIN audited USING (id), lookback
WHERE problem IS NOT NULL AND cutoff IS NOT NULL AND coalesce(last_audit < cutoff, true)
