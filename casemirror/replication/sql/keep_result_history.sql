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
)
SELECT id, version, valid_from, valid_to, state.* FROM versions WHERE state IS NOT NULL
