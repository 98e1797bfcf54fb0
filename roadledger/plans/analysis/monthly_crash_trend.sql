WITH dated AS (SELECT area, date_trunc('month', day) AS month, row_no FROM current_crashes WHERE day IS NOT NULL),
calendar AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM dated),
series AS (
    SELECT area, month, count(row_no) AS n
    FROM (FROM (SELECT DISTINCT area FROM dated), calendar) LEFT JOIN dated USING (area, month)
    GROUP BY area, month
)
SELECT area AS borough, strftime(month, '%Y-%m') AS crash_month, n AS n_crashes,
    CASE WHEN count(*) OVER last_year = 12 THEN sum(n) OVER last_year END::BIGINT AS n_last_12,
    lag(n, 12) OVER (PARTITION BY area ORDER BY month) AS n_year_before, n / nullif(n_year_before, 0) AS year_ratio
FROM series
WINDOW last_year AS (PARTITION BY area ORDER BY month ROWS 11 PRECEDING)
