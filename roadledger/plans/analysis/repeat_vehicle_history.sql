SELECT vehicle_id, count(*) AS n_crashes, min(day) AS first_day, max(day) AS last_day, min(gap)::INT AS min_gap_days
FROM (
    SELECT vehicle_id, day, day - lag(day) OVER (PARTITION BY vehicle_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT trim(vehicle_id, ' ') AS vehicle_id, collision_id FROM kept_vehicles)
    JOIN current_crashes USING (collision_id)
    WHERE length(vehicle_id) >= 4
)
GROUP BY vehicle_id
HAVING n_crashes > 1
