SELECT row_number() OVER (ORDER BY row_no) - 1 AS row_index, nullif(COLUMNS(* EXCLUDE (row_no, page_no)), '') AS "\0"
FROM crashes
