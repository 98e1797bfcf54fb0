WITH RECURSIVE reports AS (
    SELECT collision_id, lat, lon, epoch(day + clock) AS second FROM current_crashes WHERE on_map
),
links AS MATERIALIZED (
    SELECT a.collision_id, b.collision_id AS other
    FROM (SELECT *, floor(second / 600) + unnest([-1, 0, 1]) AS slot FROM reports) AS a
    JOIN reports AS b ON floor(b.second / 600) = slot
    WHERE abs(b.second - a.second) <= 600 AND 2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) <= 50
),
lowest(collision_id, group_id) USING KEY (collision_id) AS (
    SELECT DISTINCT collision_id, collision_id FROM links
    UNION ALL
    SELECT other, min(lowest.group_id)
    FROM lowest JOIN links USING (collision_id)
    JOIN recurring.lowest AS known ON known.collision_id = other AND lowest.group_id < known.group_id
    GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM lowest QUALIFY group_size > 1
