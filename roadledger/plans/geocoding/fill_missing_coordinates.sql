SELECT row_no, collision_id, latitude, longitude, NOT usable AS flag_orig_latlong_missing,
    pair[1] AS Lat_x_AI, pair[2] AS Lon_y_AI
FROM first_crashes
LEFT JOIN (
    SELECT row_no, pair FROM unplaced_crashes JOIN deciding_calls USING (request) WHERE http_status = 200
) USING (row_no)
