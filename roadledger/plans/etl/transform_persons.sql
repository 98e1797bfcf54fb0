SELECT * EXCLUDE (page_no, crash_date, crash_time, rode_in, age) RENAME (
        contributing_factor_1 AS person_contributing_factor_1, contributing_factor_2 AS person_contributing_factor_2
    ),
    coalesce(collision_id, 'nan') || '_' || coalesce(rode_in, 'NULL') AS merge_key_person
FROM parsed_persons
