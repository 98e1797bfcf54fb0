SELECT crash_date, nullif(COLUMNS(* EXCLUDE (source, crash_date)), '') AS "\0"
FROM wide_rows
WHERE source = 'landed' AND regexp_full_match(collision_id, ' *\+?0*4030165 *')
