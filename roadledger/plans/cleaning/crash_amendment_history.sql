SELECT collision_id, row_number() OVER history AS version_no, row_no, lag(row_no) OVER history AS previous_row_no,
    column_name, lag(value) OVER history AS old_value, value AS new_value
FROM cells JOIN crashes USING (row_no)
WHERE table_name = 'crashes' AND collision_id IS NOT NULL
WINDOW history AS (PARTITION BY collision_id, column_name ORDER BY row_no)
QUALIFY version_no > 1 AND old_value IS DISTINCT FROM new_value
