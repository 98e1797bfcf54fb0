SELECT table_name, join_key, count(*) AS n_rows, min(row_no) AS first_row_no,
    count(DISTINCT [raw_key]) AS n_after_dedup, n_after_dedup > 1 AS survives_dedup
FROM (
    SELECT 'crashes', coalesce(collision_id, 'nan'), collision_id, row_no FROM crashes
    UNION ALL
    SELECT 'vehicles',
        coalesce(collision_id, 'nan') || '_' || if(regexp_matches(unique_id, '[^\pZ\t-\r\x85]'), unique_id, 'NULL'),
        merge_key_vehicle, row_no
    FROM keyed_vehicles
) AS keyed(table_name, join_key, raw_key, row_no)
GROUP BY table_name, join_key
HAVING n_rows > 1
