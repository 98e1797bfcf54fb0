SELECT table_name, n_raw, n_raw - n_kept AS n_duplicates, count(row_no) AS n_unmatched, n_kept - n_unmatched AS n_used
FROM (
    SELECT 'crashes', count(*), (SELECT count(*) FROM last_crashes) FROM crashes
    UNION ALL SELECT 'vehicles', count(*), (SELECT count(*) FROM kept_vehicles) FROM vehicles
    UNION ALL SELECT 'persons', count(*), count(*) FROM persons
) AS counts(table_name, n_raw, n_kept)
LEFT JOIN lost_children USING (table_name)
GROUP BY table_name, n_raw, n_kept
