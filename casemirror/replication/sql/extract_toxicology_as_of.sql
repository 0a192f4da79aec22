WITH events AS (
    SELECT *, false AS removed FROM tox_results
    UNION ALL BY NAME
    SELECT * FROM tox_result_writes
), states AS (
    SELECT id, write_id, written_at, if(removed, NULL, struct_pack(
        case_id, entered_date, entered_time,
        test_name := translate(test_name, unsafe, ';;;;'), analyte := translate(analyte, unsafe, ';;;;'),
        result_text := translate(result_text, unsafe, ';;;;'), units := translate(units, unsafe, ';;;;'),
        specimen := translate(specimen, unsafe, ';;;;'),
        qualitative_result := translate(qualitative_result, unsafe, ';;;;'), range_id := range_id,
        range_text := translate(range_text, unsafe, ';;;;'), notes := translate(notes, unsafe, ';;;;'),
        is_deleted := is_deleted)) AS state
    FROM (SELECT *, chr(13) || chr(10) || chr(9) || '’' AS unsafe FROM events)
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY write_id NULLS FIRST)
), versions AS (
    SELECT id, count(state) OVER own AS version, written_at AS valid_from, lead(written_at) OVER own AS valid_to, state
    FROM changes
    WINDOW own AS (PARTITION BY id ORDER BY write_id NULLS FIRST)
), holding AS (
    SELECT as_of, id, version, state.*
    FROM versions,
         (VALUES (TIMESTAMP '2022-09-01 06:00'), (TIMESTAMP '2022-09-01 06:30'), (TIMESTAMP '2022-09-02 06:00')) t(as_of)
    WHERE state IS NOT NULL AND (valid_from <= as_of) IS NOT FALSE AND (valid_to > as_of) IS NOT FALSE
    QUALIFY version = max(version) OVER (PARTITION BY as_of, id)
), live AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(result_text, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(result_text AS DOUBLE))
                THEN try_cast(result_text AS DOUBLE) END AS amount
    FROM holding
    WHERE NOT is_deleted
)
SELECT t.as_of, t.id AS result_id, t.version, c.case_num, t.entered_date, t.test_name, t.analyte,
       t.result_text AS screen_result, t.amount AS quant_result, t.specimen,
       coalesce(t.qualitative_result, CASE WHEN t.amount IS NULL THEN t.result_text END) AS qualitative_result,
       coalesce(r.description, t.range_text) AS quant_range, t.units
FROM live t
JOIN cases c ON c.id = t.case_id
LEFT JOIN code_items r ON r.id = t.range_id
WHERE left(c.case_num, 2) IN ('18', '19', '20', '21')
