WITH RECURSIVE shared AS (
    FROM (SELECT DISTINCT trim(vehicle_id, ' ') AS vehicle, collision_id FROM kept_vehicles)
    WHERE length(vehicle) >= 4 AND collision_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY vehicle) > 1
),
lowest(collision_id, network_id) USING KEY (collision_id) AS (
    SELECT DISTINCT collision_id, collision_id FROM shared
    UNION ALL
    SELECT known.collision_id, min(offer)
    FROM (SELECT vehicle, min(network_id) AS offer FROM lowest JOIN shared USING (collision_id) GROUP BY vehicle)
    JOIN shared USING (vehicle)
    JOIN recurring.lowest AS known ON known.collision_id = shared.collision_id AND offer < known.network_id
    GROUP BY known.collision_id
)
SELECT DISTINCT collision_id, network_id,
    count(DISTINCT collision_id) OVER network AS n_crashes, count(DISTINCT vehicle) OVER network AS n_shared_vehicles
FROM lowest JOIN shared USING (collision_id)
WINDOW network AS (PARTITION BY network_id)
