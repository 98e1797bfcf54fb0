SELECT row_number() OVER (ORDER BY day DESC NULLS LAST, clock DESC NULLS LAST, collision_id) AS list_pos,
    collision_id, day AS crash_date, clock::VARCHAR AS crash_time, borough, on_street_name
FROM current_crashes
QUALIFY list_pos BETWEEN 201 AND 300
