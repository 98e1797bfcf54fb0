WITH typed AS (
    SELECT collision_id, stated, count(*) AS n FROM kept_vehicles JOIN labels ON raw = vehicle_type GROUP BY ALL
)
SELECT a.stated AS type_a, b.stated AS type_b,
    count(*) AS n_crashes, sum(injured)::BIGINT AS n_injured, sum(killed)::BIGINT AS n_killed
FROM typed AS a JOIN typed AS b USING (collision_id) JOIN current_crashes USING (collision_id)
WHERE a.stated < b.stated OR (a.stated = b.stated AND a.n > 1)
GROUP BY ALL
