SELECT row_no, moment AS crash_date, strftime(day, '%Y-%m') AS crash_date_YM, monthname(day) AS crash_date_Month,
    strftime(DATE '2000-01-01' + clock, '%I:%M %p') AS crash_time_fmat_12hr, day_part AS hour_classification,
    clock::VARCHAR AS crash_time, borough, zip_code, location,
    COLUMNS('_street_name$|^number_of_|^contributing_factor_|^collision_id$|^vehicle_type_'),
    true AS flag_orig_latlong_missing, NULL::DOUBLE AS Lat_x, NULL::DOUBLE AS Lon_y
FROM first_crashes
WHERE NOT usable
