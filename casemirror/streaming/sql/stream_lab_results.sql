WITH live AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(result_text, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(result_text AS DOUBLE))
                THEN try_cast(result_text AS DOUBLE) END AS amount
    FROM tox_results
    WHERE NOT is_deleted
)
SELECT t.id, c.id IS NULL AS quarantined, c.case_num, t.entered_date, t.analyte, t.amount AS quant_result,
       coalesce(t.qualitative_result, CASE WHEN t.amount IS NULL THEN t.result_text END) AS qualitative_result
FROM live t LEFT JOIN cases c ON c.id = t.case_id
