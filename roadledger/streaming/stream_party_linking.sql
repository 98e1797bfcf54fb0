SELECT p.row_no AS person_row_no, v.row_no AS vehicle_row_no, c.row_no AS crash_row_no,
    p.collision_id, borough, vehicle_type, person_type
FROM parsed_persons AS p
JOIN current_crashes AS c ON c.collision_id = p.collision_id
JOIN (FROM vehicles QUALIFY row_no = min(row_no) OVER (PARTITION BY collision_id, unique_id)) AS v
    ON v.collision_id = p.collision_id AND v.unique_id = rode_in
