SELECT row_no, moment AS crash_date, strftime(day, '%Y-%m') AS crash_date_YM, monthname(day) AS crash_date_Month,
    strftime(DATE '2000-01-01' + clock, '%I:%M %p') AS crash_time_fmat_12hr, day_part AS hour_classification,
    clock::VARCHAR AS crash_time, borough, zip_code, location, COLUMNS('_street_name$|^number_of_'), collision_id,
    false AS flag_orig_latlong_missing, lat AS Lat_x, lon AS Lon_y,
    list_filter(
        factors, lambda x, i: x NOT IN ('', 'Unspecified', 'unspecified', 'nan') AND list_position(factors, x) = i
    ) AS combined_contributing_factors,
    list_filter(
        types, lambda x, i: x NOT IN ('', 'Unspecified', 'unspecified', 'nan') AND list_position(types, x) = i
    ) AS combined_vehicle_types
FROM first_crashes
WHERE usable
