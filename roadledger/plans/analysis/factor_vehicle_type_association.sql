WITH mentions AS (FROM crash_factors JOIN crash_types USING (collision_id))
SELECT factor, vehicle_type, count(*) AS n_both, n_factor, n_type,
    count(*) * (SELECT count(DISTINCT collision_id) FROM mentions) / (n_factor * n_type) AS lift
FROM mentions
JOIN (SELECT factor, count(DISTINCT collision_id) AS n_factor FROM mentions GROUP BY ALL) USING (factor)
JOIN (SELECT vehicle_type, count(DISTINCT collision_id) AS n_type FROM mentions GROUP BY ALL) USING (vehicle_type)
GROUP BY factor, vehicle_type, n_factor, n_type
