WITH lacking AS (SELECT collision_id, lat, lon FROM current_crashes WHERE on_map AND named_borough IS NULL),
donors AS (SELECT row_no, named_borough, lat, lon FROM current_crashes WHERE on_map AND named_borough IS NOT NULL),
nearest AS (
    SELECT collision_id, named_borough AS filled_borough,
        2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) AS distance_m
    FROM lacking AS a JOIN donors AS b ON b.lat BETWEEN a.lat - 0.0023 AND a.lat + 0.0023
    WHERE distance_m <= 250
    QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY distance_m, row_no) = 1
)
SELECT collision_id, filled_borough, distance_m FROM lacking LEFT JOIN nearest USING (collision_id)
