WITH clean AS (
    SELECT id, case_id, entered_date, entered_time,
           regexp_replace(COLUMNS('^(test_name|analyte|result_text|units|specimen|qualitative_result)$'),
                          '[\r\n\t’]', ';', 'g'),
           range_id, regexp_replace(COLUMNS('^(range_text|notes)$'), '[\r\n\t’]', ';', 'g'), is_deleted
    FROM tox_results
), agreeing AS (
    SELECT id, count(*) FROM clean GROUP BY ALL
    INTERSECT
    SELECT id, count(*) FROM tox_results_copy GROUP BY ALL
), reconciled AS (
    FROM tox_results_copy t SEMI JOIN agreeing a ON t.id IS NOT DISTINCT FROM a.id
    UNION ALL
    FROM clean s ANTI JOIN agreeing a ON s.id IS NOT DISTINCT FROM a.id
), live AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(result_text, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(result_text AS DOUBLE))
                THEN try_cast(result_text AS DOUBLE) END AS amount
    FROM reconciled
    WHERE NOT is_deleted
)
SELECT regexp_replace(c.case_num, '[\r\n\t’]', ';', 'g') AS case_num,
       t.entered_date, t.test_name, t.analyte, t.result_text AS screen_result, t.amount AS quant_result,
       t.specimen, coalesce(t.qualitative_result, CASE WHEN t.amount IS NULL THEN t.result_text END) AS qualitative_result,
       coalesce(regexp_replace(r.description, '[\r\n\t’]', ';', 'g'), t.range_text) AS quant_range, t.units
FROM live t
JOIN cases c ON c.id = t.case_id
LEFT JOIN code_items r ON r.id = t.range_id
WHERE left(c.case_num, 2) IN ('18', '19', '20', '21')
