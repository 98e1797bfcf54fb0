SELECT row_no, moment AS crash_date, crash_time,
    COLUMNS('^(borough|zip_code|latitude|longitude|.*_street_name|number_of_.*|collision_id)$'),
    coalesce(array_to_string(list_filter(
        stripped, lambda x, i: lower(x) NOT IN ('', 'unspecified', 'nan') AND list_position(stripped, x) = i
    ), ', '), '') AS event_collision_factors
FROM (
    SELECT *, [regexp_replace(x, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') FOR x IN factors] AS stripped
    FROM last_crashes
)
