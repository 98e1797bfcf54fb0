WITH recorded AS (
    SELECT collision_id, stated AS vehicle_type
    FROM kept_vehicles JOIN labels ON raw = vehicle_type
    WHERE stated IS NOT NULL
)
SELECT collision_id, (SELECT count(*) FROM kept_vehicles WHERE collision_id = c.collision_id) AS n_vehicles,
    coalesce(missing, []) AS only_in_crash, coalesce(extra, []) AS only_in_vehicles
FROM current_crashes AS c
LEFT JOIN (
    SELECT collision_id, list_sort(list(vehicle_type)) AS missing
    FROM (FROM crash_types EXCEPT FROM recorded)
    GROUP BY collision_id
) USING (collision_id)
LEFT JOIN (
    SELECT collision_id, list_sort(list(vehicle_type)) AS extra
    FROM (FROM recorded EXCEPT FROM crash_types)
    GROUP BY collision_id
) USING (collision_id)
WHERE missing IS NOT NULL OR extra IS NOT NULL
