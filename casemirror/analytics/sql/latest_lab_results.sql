SELECT case_id, lower(trim(analyte, ' ')) AS analyte, specimen, id AS result_id, entered_date, result_text, units,
       lead(result_text) OVER newest AS previous_text,
       count(*) OVER (PARTITION BY case_id, lower(trim(analyte, ' ')), specimen) AS reports
FROM tox_results
WHERE NOT is_deleted AND case_id IS NOT NULL AND analyte IS NOT NULL
WINDOW newest AS (PARTITION BY case_id, lower(trim(analyte, ' ')), specimen ORDER BY entered_date DESC NULLS LAST, id DESC)
QUALIFY row_number() OVER newest = 1
