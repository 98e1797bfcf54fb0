WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM current_crashes
),
series AS (
    SELECT day, count(collision_id) AS n_crashes FROM calendar LEFT JOIN current_crashes USING (day) GROUP BY day
)
SELECT day AS crash_day, n_crashes,
    CASE WHEN count(*) OVER weeks_before = 8 THEN median(n_crashes) OVER weeks_before END AS n_usual,
    CASE WHEN n_usual IS NULL THEN 'unrated'
        WHEN abs(n_crashes - n_usual) <= 3 * sqrt(greatest(n_usual, 1)) THEN 'usual'
        WHEN n_crashes > n_usual THEN 'surge' ELSE 'drop' END AS day_kind
FROM series
WINDOW weeks_before AS (PARTITION BY isodow(day) ORDER BY day ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
