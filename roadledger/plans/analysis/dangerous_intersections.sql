SELECT area AS borough,
    row_number() OVER worst_first::INT AS danger_rank,
    streets[1] AS street_a, streets[2] AS street_b,
    count(*) AS n_crashes, sum(injured)::BIGINT AS n_injured, sum(killed)::BIGINT AS n_killed
FROM current_crashes
WHERE streets IS NOT NULL
GROUP BY area, streets
WINDOW worst_first AS (PARTITION BY area ORDER BY sum(injured + killed) DESC, count(*) DESC, streets)
QUALIFY danger_rank <= 20
