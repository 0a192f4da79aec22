WITH listed AS (
    SELECT to_table, column_name, min(ordinal_position) AS place, count(constraint_name) > 0 AS is_key
    FROM table_list
    JOIN catalog_columns ON lower(table_schema) = lower(from_schema) AND lower(table_name) = lower(from_table)
    WHERE table_catalog = 'source'
    GROUP BY 1, 2
), names AS (
    SELECT to_table, list(column_name) AS every_name,
           string_agg(column_name, ',' ORDER BY place, column_name) FILTER (is_key) AS constrained,
           string_agg(column_name, ',' ORDER BY place, column_name)
               FILTER (column_name IN ('death_record_id', 'case_num')) AS fallback
    FROM listed
    GROUP BY 1
)
SELECT to_table,
       CASE WHEN constrained IS NOT NULL THEN 'constraint' WHEN fallback IS NOT NULL THEN 'fallback' ELSE 'none' END AS key_source,
       coalesce(constrained, fallback) AS key_columns,
       CASE WHEN from_schema = 'dbo' THEN 'audit_id'
            WHEN list_contains(every_name, 'death_record_id') THEN 'parent_time'
            WHEN list_contains(every_name, 'case_num') THEN 'case_number'
            ELSE 'none' END AS change_detector,
       CASE change_detector WHEN 'audit_id' THEN id_column WHEN 'parent_time' THEN 'death_record_id'
                            WHEN 'case_number' THEN 'case_num' END AS change_column
FROM table_list LEFT JOIN names USING (to_table)
