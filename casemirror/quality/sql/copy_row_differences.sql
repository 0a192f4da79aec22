WITH clean AS (
    SELECT id, case_id, entered_date, entered_time,
           regexp_replace(COLUMNS('^(test_name|analyte|result_text|units|specimen|qualitative_result)$'),
                          '[\r\n\t’]', ';', 'g'),
           range_id, regexp_replace(COLUMNS('^(range_text|notes)$'), '[\r\n\t’]', ';', 'g'), is_deleted
    FROM tox_results
)
SELECT 'source' AS only_in, * FROM clean s ANTI JOIN tox_results_copy t ON s IS NOT DISTINCT FROM t
UNION ALL
SELECT 'target', * FROM tox_results_copy t ANTI JOIN clean s ON s IS NOT DISTINCT FROM t
