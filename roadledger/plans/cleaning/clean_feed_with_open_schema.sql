WITH pinned AS (SELECT list(column_name) AS names FROM source_columns WHERE table_name = 'crashes'),
kept AS (
    SELECT *, [*COLUMNS('^contributing_factor')] AS factors, [*COLUMNS('^vehicle_type')] AS types,
        [CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(x AS DOUBLE)) THEN nullif(x::DOUBLE, 0) END FOR x IN [latitude, longitude]] AS degrees
    FROM fetched_crashes
    QUALIFY 1 = row_number() OVER (PARTITION BY collision_id ORDER BY fetch_id, record_pos)
)
SELECT fetch_id, record_pos, collision_id, moment AS crash_date,
    CASE WHEN regexp_full_match(crash_time, '(?i) *\d\d?:[0-5]\d(:[0-5]\d)?( [ap]m)? *') THEN try_strptime(
        upper(trim(crash_time, ' ')), ['%H:%M', '%H:%M:%S', '%I:%M %p', '%I:%M:%S %p']
    )::TIME::VARCHAR END AS crash_time,
    borough, zip_code, COLUMNS('_street_name$|^number_of_persons'), degrees[1] AS Lat_x, degrees[2] AS Lon_y,
    list_filter(
        factors, lambda x, i: x NOT IN ('', 'Unspecified', 'unspecified', 'nan') AND list_position(factors, x) = i
    ) AS combined_contributing_factors,
    list_filter(
        types, lambda x, i: x NOT IN ('', 'Unspecified', 'unspecified', 'nan') AND list_position(types, x) = i
    ) AS combined_vehicle_types,
    list_sort([
        field.key || '=' || field.value FOR field IN map_entries(from_json(record, '"MAP(VARCHAR, VARCHAR)"'))
        IF field.value IS NOT NULL AND NOT list_contains(names, field.key)
    ]) AS extra_fields
FROM kept JOIN feed_records USING (fetch_id, record_pos) LEFT JOIN dates ON raw = crash_date, pinned
WHERE list_count(degrees) = 2
