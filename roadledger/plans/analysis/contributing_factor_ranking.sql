SELECT year(day)::INT AS crash_year, factor,
    count(*) AS n_crashes, sum(injured)::BIGINT AS n_injured, sum(killed)::BIGINT AS n_killed,
    n_crashes / n_in_year AS crash_share,
    rank() OVER (PARTITION BY crash_year ORDER BY n_crashes DESC)::INT AS factor_rank
FROM (SELECT *, count(*) OVER (PARTITION BY year(day)) AS n_in_year FROM current_crashes WHERE day IS NOT NULL)
JOIN crash_factors USING (collision_id)
GROUP BY crash_year, factor, n_in_year
