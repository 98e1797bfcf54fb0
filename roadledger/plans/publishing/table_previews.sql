SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY row_no)::INT AS preview_pos,
    row_no, collision_id, unique_id, crash_date, crash_time
FROM (
    SELECT 'crashes' AS table_name, * FROM crashes
    UNION ALL BY NAME SELECT 'vehicles' AS table_name, * FROM vehicles
    UNION ALL BY NAME SELECT 'persons' AS table_name, * FROM persons
)
QUALIFY preview_pos <= 5
