WITH kept AS (
    SELECT 'crashes' AS table_name, row_no, moment FROM last_crashes
    UNION ALL SELECT 'vehicles', row_no, NULL FROM kept_vehicles
    UNION ALL SELECT 'persons', row_no, NULL FROM persons
)
SELECT table_name, row_no,
    max(as_integer) FILTER (column_name = 'collision_id') AS collision_id,
    max(as_integer) FILTER (column_name = 'unique_id') AS unique_id,
    max(as_integer) FILTER (column_name = 'vehicle_id' AND table_name = 'persons') AS person_vehicle_id,
    moment AS crash_date,
    max(as_decimal) FILTER (column_name = 'latitude') AS latitude,
    max(as_decimal) FILTER (column_name = 'longitude') AS longitude,
    try_cast(max(as_integer) FILTER (column_name = 'number_of_persons_injured') AS INT) AS number_of_persons_injured,
    try_cast(max(as_integer) FILTER (column_name = 'vehicle_year') AS INT) AS vehicle_year,
    try_cast(max(as_integer) FILTER (column_name = 'vehicle_occupants') AS INT) AS vehicle_occupants,
    try_cast(max(as_integer) FILTER (column_name = 'person_age') AS INT) AS person_age
FROM kept JOIN cells USING (table_name, row_no)
GROUP BY table_name, row_no, moment
