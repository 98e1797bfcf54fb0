SELECT *
FROM fetched_crashes
QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY fetch_id DESC, record_pos DESC) = 1
