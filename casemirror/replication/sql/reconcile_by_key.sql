WITH clean AS (
    SELECT id, case_id, entered_date, entered_time,
           regexp_replace(COLUMNS('^(test_name|analyte|result_text|units|specimen|qualitative_result)$'),
                          '[\r\n\t’]', ';', 'g'),
           range_id, regexp_replace(COLUMNS('^(range_text|notes)$'), '[\r\n\t’]', ';', 'g'), is_deleted
    FROM tox_results
), agreeing AS (
    SELECT id, case_id, range_id, count(*) FROM clean GROUP BY ALL
    INTERSECT
    SELECT id, case_id, range_id, count(*) FROM tox_results_copy GROUP BY ALL
)
FROM tox_results_copy t SEMI JOIN agreeing a ON t.id IS NOT DISTINCT FROM a.id
    AND t.case_id IS NOT DISTINCT FROM a.case_id
    AND t.range_id IS NOT DISTINCT FROM a.range_id
UNION ALL
FROM clean s ANTI JOIN agreeing a ON s.id IS NOT DISTINCT FROM a.id
    AND s.case_id IS NOT DISTINCT FROM a.case_id
    AND s.range_id IS NOT DISTINCT FROM a.range_id
