SELECT strftime(day, '%Y-%m') AS crash_date_YM, monthname(day) AS crash_date_Month,
    count(*) AS n_crashes, sum(injured)::BIGINT AS n_injured
FROM last_crashes
WHERE day IS NOT NULL
GROUP BY ALL
