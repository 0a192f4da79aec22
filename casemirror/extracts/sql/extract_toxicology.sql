WITH live AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(result_text, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(result_text AS DOUBLE))
                THEN try_cast(result_text AS DOUBLE) END AS amount
    FROM tox_results
    WHERE NOT is_deleted
)
SELECT c.case_num, t.entered_date, t.test_name, t.analyte, t.result_text AS screen_result, t.amount AS quant_result,
       t.specimen, coalesce(t.qualitative_result, CASE WHEN t.amount IS NULL THEN t.result_text END) AS qualitative_result,
       coalesce(r.description, t.range_text) AS quant_range, t.units
FROM live t
JOIN cases c ON c.id = t.case_id
LEFT JOIN code_items r ON r.id = t.range_id
WHERE left(c.case_num, 2) IN ('18', '19', '20', '21')
