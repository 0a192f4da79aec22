WITH named AS (
    SELECT * REPLACE (lower(table_schema) AS table_schema, lower(table_name) AS table_name) FROM catalog_columns
), declared AS (
    FROM named WHERE table_catalog = 'declared'
)
SELECT DISTINCT table_schema, table_name, column_name, data_type, character_maximum_length AS max_length
FROM (FROM named WHERE table_catalog = 'source')
SEMI JOIN declared t USING (table_schema, table_name)
ANTI JOIN declared c USING (table_schema, table_name, column_name)
