SELECT table_name, child.row_no, collision_id, dates.moment::DATE AS child_date, day AS crash_date,
    left(times.clock::VARCHAR, 5) AS child_time, left(crash.clock::VARCHAR, 5) AS crash_time,
    coalesce(child_date <> day, false) AS date_differs,
    coalesce(child_time <> left(crash.clock::VARCHAR, 5), false) AS time_differs
FROM (
    SELECT 'vehicles' AS table_name, row_no, collision_id, crash_date, crash_time FROM vehicles
    UNION ALL SELECT 'persons', row_no, collision_id, crash_date, crash_time FROM persons
) AS child
JOIN current_crashes AS crash USING (collision_id)
LEFT JOIN dates ON dates.raw = child.crash_date
LEFT JOIN times ON times.raw = child.crash_time
WHERE date_differs OR time_differs
