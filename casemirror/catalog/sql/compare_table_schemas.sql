WITH typed AS (
    SELECT * REPLACE (lower(table_schema) AS table_schema, lower(table_name) AS table_name),
           concat(upper(data_type),
                  CASE WHEN character_maximum_length > 0 THEN concat('(', character_maximum_length, ')')
                       WHEN character_maximum_length IS NOT NULL THEN '(MAX)' END,
                  CASE WHEN numeric_scale <> 0 THEN concat('(', numeric_precision, ',', numeric_scale, ')') END
           ) AS column_type
    FROM catalog_columns
), source AS (
    SELECT to_table, column_name, column_type
    FROM table_list JOIN typed ON table_schema = lower(from_schema) AND table_name = lower(from_table)
    WHERE table_catalog = 'source'
), target AS (
    SELECT to_table, column_name, column_type
    FROM table_list JOIN typed ON table_schema = lower(to_schema) AND table_name = lower(to_table)
    WHERE table_catalog = 'target'
), differences AS (
    SELECT *, 'source' AS only_in FROM (FROM source EXCEPT FROM target)
    UNION ALL
    SELECT *, 'target' FROM (FROM target EXCEPT FROM source)
)
SELECT * FROM differences
