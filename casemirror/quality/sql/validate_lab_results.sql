WITH checked AS (
    SELECT t.id, nullif(concat_ws(',',
        CASE WHEN c.id IS NULL THEN 'no_case' END,
        CASE WHEN coalesce(trim(analyte, ' '), '') = '' THEN 'no_analyte' END,
        CASE WHEN greatest(length(test_name), length(analyte), length(result_text), length(units), length(specimen),
                           length(qualitative_result), length(range_text), length(notes)) > 255 THEN 'too_long' END
    ), '') AS reasons
    FROM tox_results t LEFT JOIN cases c ON c.id = t.case_id
)
SELECT id, reasons IS NULL AS accepted, reasons FROM checked
