WITH clean AS (
    SELECT id, case_id, entered_date, entered_time,
           regexp_replace(COLUMNS('^(test_name|analyte|result_text|units|specimen|qualitative_result)$'),
                          '[\r\n\t’]', ';', 'g'),
           range_id, regexp_replace(COLUMNS('^(range_text|notes)$'), '[\r\n\t’]', ';', 'g'), is_deleted
    FROM tox_results
), changed AS (
    SELECT table_id AS id FROM audits WHERE lower(table_name) = 'tox_results'
)
FROM tox_results_copy ANTI JOIN changed USING (id)
UNION ALL
FROM clean SEMI JOIN changed USING (id)
