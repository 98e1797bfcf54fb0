SELECT p.row_no, p.collision_id, moment AS crash_date, borough, person_type, person_age, bodily_injury,
    CASE WHEN rode_in IS NULL THEN 'none' WHEN v.row_no IS NULL THEN 'dangling' ELSE 'linked' END AS vehicle_link,
    vehicle_type, vehicle_make
FROM parsed_persons AS p
JOIN current_crashes AS c ON c.collision_id = p.collision_id
LEFT JOIN kept_vehicles AS v ON v.collision_id = p.collision_id AND v.unique_id = rode_in
