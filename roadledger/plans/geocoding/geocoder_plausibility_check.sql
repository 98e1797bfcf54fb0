WITH centres AS (
    SELECT nullif(trim(zip_code, ' '), '') AS code, median(lat) AS lat, median(lon) AS lon
    FROM current_crashes
    WHERE on_map
    GROUP BY code
)
SELECT call_id,
    2 * 6371000 * asin(sqrt(sin(radians(lat - pair[1]) / 2) ^ 2
        + cos(radians(pair[1])) * cos(radians(lat)) * sin(radians(lon - pair[2]) / 2) ^ 2)) AS distance_m,
    distance_m > 3000 AS suspect
FROM calls LEFT JOIN centres ON code = trim(zip_code, ' ')
WHERE http_status = 200 AND abs(pair[1]) <= 90 AND abs(pair[2]) <= 180
