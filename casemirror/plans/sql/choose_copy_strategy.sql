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
), rules AS (
    SELECT to_table, round_number,
           CASE WHEN round_number >= 3 THEN 1
                WHEN to_table IN (SELECT to_table FROM differences) THEN 2
                WHEN replace_table AND last_update_datetime < TIMESTAMP '2022-09-01 06:00:00' - INTERVAL 6 HOUR THEN 3
                WHEN coalesce(last_update_datetime < TIMESTAMP '2022-09-01 06:00:00' - INTERVAL 30 DAY, true) THEN 4
                WHEN coalesce(to_rows, 0) = 0 THEN 5
                WHEN replace_table AND from_rows <> to_rows THEN 6
                WHEN replace_updated THEN 7
                WHEN replace_keys THEN 8
                ELSE 9 END AS rule_number
    FROM table_list, (VALUES (1), (3)) passes(round_number)
)
SELECT *,
       CASE WHEN rule_number IN (1, 8) THEN 'keyed'
            WHEN rule_number = 9 THEN 'skip'
            WHEN rule_number = 7 AND lower(to_table) IN (SELECT lower(table_name) FROM copy_log WHERE copy_rows > 0)
                THEN 'changed'
            ELSE 'full' END AS strategy
FROM rules
