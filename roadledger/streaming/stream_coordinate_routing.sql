SELECT row_no, collision_id, if(usable, 'usable', 'quarantine') AS destination,
    CASE WHEN usable THEN lat END AS Lat_x, CASE WHEN usable THEN lon END AS Lon_y,
    bool_or(NOT usable) OVER same_id AS ever_bad
FROM parsed_crashes
WINDOW same_id AS (PARTITION BY collision_id)
QUALIFY row_no = max(row_no) OVER same_id
