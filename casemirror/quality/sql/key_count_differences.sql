WITH sides AS (
    SELECT case_id, range_id, true AS in_source FROM tox_results
    UNION ALL
    SELECT case_id, range_id, false FROM tox_results_copy
), ruled AS (
    SELECT 'null_safe' AS null_rule, * FROM sides
    UNION ALL
    SELECT 'null_as_zero', coalesce(case_id, 0), coalesce(range_id, 0), in_source FROM sides
)
SELECT null_rule, case_id, range_id, count(*) FILTER (in_source) AS source_rows, count(*) FILTER (NOT in_source) AS target_rows,
       CASE WHEN target_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'surplus' ELSE 'count' END AS difference
FROM ruled
GROUP BY 1, 2, 3
HAVING source_rows <> target_rows
