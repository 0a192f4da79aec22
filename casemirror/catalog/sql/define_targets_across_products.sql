WITH listed AS (
    SELECT t.to_table, c.column_name, c.ordinal_position, lower(c.data_type) AS kind,
           c.character_maximum_length AS n, c.numeric_precision AS p, coalesce(c.numeric_scale, 0) AS s
    FROM table_list t
    JOIN catalog_columns c ON lower(c.table_schema) = lower(t.from_schema) AND lower(c.table_name) = lower(t.from_table)
    WHERE c.table_catalog = 'source'
), typed AS (
    SELECT DISTINCT to_table, column_name, ordinal_position, CASE
        WHEN kind = 'int' THEN 'INTEGER'
        WHEN kind = 'bigint' THEN 'BIGINT'
        WHEN kind IN ('smallint', 'tinyint') THEN 'SMALLINT'
        WHEN kind = 'bit' THEN 'BOOLEAN'
        WHEN kind = 'float' THEN 'DOUBLE'
        WHEN kind = 'date' THEN 'DATE'
        WHEN kind = 'datetime' THEN 'TIMESTAMP'
        WHEN kind = 'uniqueidentifier' THEN 'CHAR(36)'
        WHEN kind = 'varbinary' THEN 'BLOB'
        WHEN kind IN ('char', 'nchar') AND n BETWEEN 1 AND 254 THEN 'CHAR(' || n || ')'
        WHEN kind IN ('char', 'nchar', 'varchar', 'nvarchar')
            THEN if(n BETWEEN 1 AND 32672, 'VARCHAR(' || n || ')', 'CLOB')
        WHEN kind IN ('decimal', 'numeric') AND p BETWEEN 1 AND 31 AND s BETWEEN 0 AND p
            THEN 'DECIMAL(' || p || ',' || s || ')'
        END AS target_type
    FROM listed
)
SELECT *, bool_and(target_type IS NOT NULL) OVER (PARTITION BY to_table) AS creatable FROM typed
