SELECT to_table, from_rows - to_rows AS row_gap, coalesce(from_rows <> to_rows, false) AS out_of_sync,
       coalesce(sum(copy_rows), 0)::BIGINT AS logged_rows, coalesce(logged_rows = to_rows, false) AS log_agrees,
       coalesce(first(copy_rows ORDER BY copy_datetime DESC, copy_rows DESC) < 0, false) AS interrupted
FROM table_list LEFT JOIN copy_log ON lower(table_name) = lower(to_table)
GROUP BY to_table, from_rows, to_rows
