SELECT weekday::INT AS day_of_week, part AS hour_classification, count(row_no) AS n_crashes,
    coalesce(sum(injured), 0)::BIGINT AS n_injured, coalesce(sum(killed), 0)::BIGINT AS n_killed,
    n_crashes / nullif(sum(n_crashes) OVER (), 0) AS crash_share
FROM (
    SELECT range, unnest(['Night', 'Morning', 'Midday', 'Afternoon', 'Evening']) FROM range(1, 8)
) AS slots(weekday, part)
LEFT JOIN current_crashes ON isodow(day) = weekday AND day_part = part
GROUP BY weekday, part
