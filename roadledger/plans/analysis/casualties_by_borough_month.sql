SELECT ['borough_month', 'borough', 'month', 'all'][grouping(area, month) + 1] AS total_level,
    coalesce(area, 'ALL') AS borough, coalesce(month, 'ALL') AS crash_month,
    count(*) AS n_crashes, sum(injured)::BIGINT AS n_injured, sum(killed)::BIGINT AS n_killed,
    coalesce(sum(counts[3]), 0)::BIGINT AS n_pedestrians_injured,
    coalesce(sum(counts[5]), 0)::BIGINT AS n_cyclists_injured
FROM (SELECT *, strftime(day, '%Y-%m') AS month FROM current_crashes WHERE day IS NOT NULL)
GROUP BY CUBE (area, month)
HAVING n_crashes > 0
