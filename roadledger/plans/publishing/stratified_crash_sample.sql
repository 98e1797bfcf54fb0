SELECT collision_id, area AS borough, n_all / count(*) OVER (PARTITION BY area) AS sample_weight,
    (SELECT count(*) FROM vehicles WHERE collision_id = drawn.collision_id) AS n_vehicle_rows,
    (SELECT count(*) FROM persons WHERE collision_id = drawn.collision_id) AS n_person_rows
FROM (
    SELECT collision_id, area, count(*) OVER (PARTITION BY area) AS n_all
    FROM current_crashes
    QUALIFY row_number() OVER (PARTITION BY area ORDER BY sha256(collision_id)) <= 100
) AS drawn
