SELECT *, n_non_null - n_distinct AS n_repeats, n_non_null = n_distinct AS is_unique
FROM (
    SELECT 'crashes', 'collision_id', count(*), count(collision_id), count(DISTINCT collision_id) FROM crashes
    UNION ALL SELECT 'vehicles', 'unique_id', count(*), count(unique_id), count(DISTINCT unique_id) FROM vehicles
    UNION ALL SELECT 'vehicles', 'vehicle_id', count(*), count(vehicle_id), count(DISTINCT vehicle_id) FROM vehicles
    UNION ALL SELECT 'vehicles', 'collision_id,unique_id', count(*), count(collision_id || unique_id),
        count(DISTINCT (collision_id, unique_id)) FILTER (collision_id || unique_id IS NOT NULL) FROM vehicles
    UNION ALL SELECT 'persons', 'unique_id', count(*), count(unique_id), count(DISTINCT unique_id) FROM persons
    UNION ALL SELECT 'persons', 'person_id', count(*), count(person_id), count(DISTINCT person_id) FROM persons
) AS counts(table_name, key_name, n_rows, n_non_null, n_distinct)
