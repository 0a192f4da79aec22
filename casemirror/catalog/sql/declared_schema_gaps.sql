WITH typed AS (
    SELECT * REPLACE (lower(table_schema) AS table_schema, lower(table_name) AS table_name),
           concat(upper(data_type),
                  CASE WHEN character_maximum_length > 0 THEN concat('(', character_maximum_length, ')')
                       WHEN character_maximum_length IS NOT NULL THEN '(MAX)' END,
                  CASE WHEN numeric_scale <> 0 THEN concat('(', numeric_precision, ',', numeric_scale, ')') END
           ) AS column_type
    FROM catalog_columns
), live AS (
    FROM typed WHERE table_catalog = 'source'
), declared AS (
    SELECT table_schema, table_name, column_name, if(upper(data_type) = 'INTEGER', 'INT', upper(data_type)) AS declared_type
    FROM typed
    WHERE table_catalog = 'declared'
)
SELECT DISTINCT table_schema, table_name, column_name,
       CASE WHEN NOT EXISTS (FROM live t WHERE t.table_schema = d.table_schema AND t.table_name = d.table_name)
                THEN 'table_missing'
            WHEN column_type IS NULL THEN 'column_missing'
            ELSE 'retyped' END AS gap,
       declared_type, column_type AS live_type
FROM declared d LEFT JOIN live USING (table_schema, table_name, column_name)
WHERE declared_type IS DISTINCT FROM column_type
