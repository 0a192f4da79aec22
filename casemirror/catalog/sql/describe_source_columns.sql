WITH typed AS (
    SELECT * REPLACE (lower(table_schema) AS table_schema, lower(table_name) AS table_name),
           concat(upper(data_type),
                  CASE WHEN character_maximum_length > 0 THEN concat('(', character_maximum_length, ')')
                       WHEN character_maximum_length IS NOT NULL THEN '(MAX)' END,
                  CASE WHEN numeric_scale <> 0 THEN concat('(', numeric_precision, ',', numeric_scale, ')') END
           ) AS column_type
    FROM catalog_columns
)
SELECT DISTINCT table_schema, table_name, ordinal_position, column_name, column_type,
       (count(constraint_name) OVER (PARTITION BY table_schema, table_name, column_name) > 0)::INT AS is_key
FROM typed
WHERE table_catalog = 'source'
