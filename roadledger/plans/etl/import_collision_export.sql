SELECT table_name, nullif(COLUMNS(* EXCLUDE (table_name)), '') AS '\0'
FROM (
    SELECT 'crashes' AS table_name, collision_id, NULL AS unique_id, NULL AS vehicle_id,
        borough, zip_code, cross_street_name, number_of_persons_injured
    FROM last_crashes
    UNION ALL BY NAME
    SELECT 'vehicles' AS table_name, collision_id, unique_id, vehicle_id, vehicle_type, public_property_damage_type
    FROM (FROM kept_vehicles WHERE concat(*COLUMNS(* EXCLUDE (row_no, collision_id, merge_key_vehicle))) <> '')
    SEMI JOIN crashes USING (collision_id)
    UNION ALL BY NAME
    SELECT 'persons' AS table_name, collision_id, unique_id_person AS unique_id, vehicle_id_person AS vehicle_id,
        person_type, person_age, safety_equipment
    FROM wide_rows
    WHERE source = 'landed' AND merge_key_person IS NOT NULL
)
