SELECT collision_id, crash_time, borough, latitude, longitude, number_of_persons_injured, unique_id, vehicle_type,
    unique_id_person, person_type, person_age
FROM wide_rows
WHERE source = 'both'
