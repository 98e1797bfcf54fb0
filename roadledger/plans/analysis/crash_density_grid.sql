SELECT cells_per_degree,
    floor(lat * cells_per_degree)::BIGINT AS cell_y, floor(lon * cells_per_degree)::BIGINT AS cell_x,
    count(*) AS n_crashes, sum(injured)::BIGINT AS n_injured, sum(killed)::BIGINT AS n_killed
FROM (SELECT *, unnest([16, 128, 1024]) AS cells_per_degree FROM current_crashes WHERE on_map)
GROUP BY ALL
