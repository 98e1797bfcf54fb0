SELECT table_name, column_name, value AS id_value, count(*) AS approx_rows
FROM cells
WHERE table_name <> 'crashes' AND column_name IN ('collision_id', 'unique_id', 'vehicle_id', 'person_id')
GROUP BY table_name, column_name, value
QUALIFY value IS NOT NULL AND 100 * approx_rows >= sum(approx_rows) OVER (PARTITION BY table_name, column_name)
