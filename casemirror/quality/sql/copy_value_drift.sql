WITH clean AS (
    SELECT id, case_id, entered_date, entered_time,
           regexp_replace(COLUMNS('^(test_name|analyte|result_text|units|specimen|qualitative_result)$'),
                          '[\r\n\t’]', ';', 'g'),
           range_id, regexp_replace(COLUMNS('^(range_text|notes)$'), '[\r\n\t’]', ';', 'g'), is_deleted
    FROM tox_results
), wanted AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clean) UNPIVOT INCLUDE NULLS (wanted FOR column_name IN (* EXCLUDE (id)))
), found AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM tox_results_copy) UNPIVOT INCLUDE NULLS (found FOR column_name IN (* EXCLUDE (id)))
), compared AS (
    SELECT *, w.wanted IS DISTINCT FROM f.found AS differs FROM wanted w JOIN found f USING (id, column_name)
)
SELECT column_name, count(id) AS pairs, count(*) FILTER (differs) AS differing,
       count(*) FILTER (differs AND found IS NULL) AS null_in_copy,
       count(*) FILTER (differs AND wanted IS NULL) AS null_in_source,
       count(DISTINCT id) FILTER (differs) AS ids_affected
FROM (SELECT column_name FROM (DESCRIBE tox_results) WHERE column_name <> 'id')
LEFT JOIN compared USING (column_name)
GROUP BY 1
