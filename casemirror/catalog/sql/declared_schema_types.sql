WITH declared AS (
    SELECT *, replace(upper(data_type), ' ', '') AS spelled FROM catalog_columns WHERE table_catalog = 'declared'
)
SELECT DISTINCT table_schema, table_name, ordinal_position, column_name,
       CASE WHEN spelled IN ('INTEGER', 'INT') THEN 'int'
            WHEN spelled = 'BIGINT' THEN 'bigint'
            WHEN spelled = 'BIT' THEN 'boolean'
            WHEN spelled = 'DATE' THEN 'date'
            WHEN spelled = 'DATETIME' THEN 'timestamp_ntz'
            WHEN spelled = 'FLOAT' THEN 'double'
            WHEN spelled = 'DECIMAL' THEN 'decimal(18,0)'
            WHEN regexp_full_match(spelled, 'DECIMAL\(\d+,\d+\)') THEN lower(spelled)
            WHEN regexp_full_match(spelled, '(CHAR|NCHAR|VARCHAR|NVARCHAR)\((MAX|\d{1,9})\)') THEN 'string'
       END AS spark_type,
       CASE WHEN spark_type = 'string' THEN try_cast(regexp_extract(spelled, '\d+') AS INT) END AS max_length
FROM declared
