SELECT * FROM table_list WHERE from_rows <> to_rows
