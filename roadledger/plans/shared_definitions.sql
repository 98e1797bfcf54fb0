-- Definitions that the SQL statements of the jobs share.
WITH
-- Each raw value that occurs, with what it parses to.
dates AS (
    SELECT raw,
        CASE WHEN regexp_full_match(raw, ' *\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?)? *')
            AND trim(raw, ' ') NOT LIKE '0000%' THEN try_cast(trim(raw, ' ') AS TIMESTAMP) END AS moment
    FROM (
        SELECT crash_date FROM crashes UNION SELECT crash_date FROM vehicles UNION SELECT crash_date FROM persons
        UNION SELECT unnest(try(json_extract_string(body, '$[*].crash_date'))) FROM feed_pages
    ) AS seen(raw)
),
times AS (
    SELECT raw,
        CASE WHEN regexp_full_match(raw, '(?i) *\d\d?:[0-5]\d(:[0-5]\d)?( [ap]m)? *') THEN
            try_strptime(upper(trim(raw, ' ')), ['%H:%M', '%H:%M:%S', '%I:%M %p', '%I:%M:%S %p'])::TIME END AS clock,
        CASE WHEN hour(clock) IN (7, 8, 9, 10) THEN 'Morning' WHEN hour(clock) IN (11, 12, 13) THEN 'Midday'
            WHEN hour(clock) BETWEEN 14 AND 18 THEN 'Afternoon' WHEN hour(clock) BETWEEN 19 AND 22 THEN 'Evening'
            WHEN clock IS NOT NULL THEN 'Night' END AS day_part
    FROM (
        SELECT crash_time FROM crashes UNION SELECT crash_time FROM vehicles UNION SELECT crash_time FROM persons
    ) AS seen(raw)
),
labels AS (
    SELECT raw,
        nullif(upper(regexp_replace(raw, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), '') AS label,
        coalesce(label, 'UNKNOWN') AS known,
        CASE WHEN label NOT IN ('UNSPECIFIED', 'NAN') THEN label END AS stated,
        regexp_replace(label, '[\pZ\t-\r\x85]+', ' ', 'g') AS street
    FROM (
        SELECT unnest([*COLUMNS('borough|street_name|contributing_factor|vehicle_type')]) FROM crashes
        UNION SELECT vehicle_type FROM vehicles
        UNION SELECT unnest([person_type, safety_equipment, bodily_injury, ped_action]) FROM persons
    ) AS seen(raw)
),
-- One row per raw row and source column.
cells AS (
    SELECT *,
        CASE WHEN regexp_full_match(value, ' *[+-]?\d+ *') THEN try_cast(value AS BIGINT) END AS as_integer,
        CASE WHEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(value AS DOUBLE)) THEN value::DOUBLE END AS as_decimal
    FROM (
        SELECT 'crashes' AS table_name, * FROM crashes
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, page_no))))
        UNION ALL SELECT 'vehicles', * FROM vehicles
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, page_no))))
        UNION ALL SELECT 'persons', * FROM persons
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, page_no))))
    )
),
source_columns AS (
    SELECT table_name, column_name, ordinal_position::INT - 2 AS column_pos
    FROM information_schema.columns
    WHERE table_name IN ('crashes', 'vehicles', 'persons') AND ordinal_position > 2
),
-- Crashes with their parsed values, and the ways in which repeats are removed.
parsed_crashes AS (
    SELECT crashes.*, moment, moment::DATE AS day, clock, day_part, area.label AS named_borough, area.known AS area,
        [CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(x AS DOUBLE)) THEN nullif(x::DOUBLE, 0) END
            FOR x IN [latitude, longitude]] AS degrees,
        degrees[1] AS lat, degrees[2] AS lon,
        lat IS NOT NULL AND lon IS NOT NULL AS usable,
        usable AND abs(lat) <= 90 AND abs(lon) <= 180 AS on_map,
        [CASE WHEN regexp_full_match(x, ' *\d{1,9} *') THEN x::BIGINT END FOR x IN raw_counts] AS counts,
        coalesce(counts[1], 0) AS injured, coalesce(counts[2], 0) AS killed,
        CASE WHEN on_street.street < off_street.street THEN [on_street.street, off_street.street]
            WHEN on_street.street >= off_street.street THEN [off_street.street, on_street.street] END AS streets
    FROM (
        SELECT *, [*COLUMNS('^number_of')] AS raw_counts, [*COLUMNS('^contributing_factor')] AS factors,
            [*COLUMNS('^vehicle_type')] AS types
        FROM crashes
    ) AS crashes
    JOIN dates ON dates.raw IS NOT DISTINCT FROM crash_date
    JOIN times ON times.raw IS NOT DISTINCT FROM crash_time
    JOIN labels AS area ON area.raw IS NOT DISTINCT FROM borough
    JOIN labels AS on_street ON on_street.raw IS NOT DISTINCT FROM on_street_name
    JOIN labels AS off_street ON off_street.raw IS NOT DISTINCT FROM off_street_name
),
first_crashes AS (FROM parsed_crashes WHERE row_no IN (SELECT min(row_no) FROM crashes GROUP BY collision_id)),
last_crashes AS (FROM parsed_crashes WHERE row_no IN (SELECT max(row_no) FROM crashes GROUP BY collision_id)),
current_crashes AS (FROM last_crashes WHERE collision_id IS NOT NULL),
crash_factors AS (
    SELECT DISTINCT collision_id, stated AS factor
    FROM (SELECT collision_id, unnest(factors) AS raw FROM current_crashes) JOIN labels USING (raw)
    WHERE stated IS NOT NULL
),
crash_types AS (
    SELECT DISTINCT collision_id, stated AS vehicle_type
    FROM (SELECT collision_id, unnest(types) AS raw FROM current_crashes) JOIN labels USING (raw)
    WHERE stated IS NOT NULL
),
page_flags AS (
    SELECT row_no, page_no, collision_id,
        count(*) OVER (PARTITION BY page_no, collision_id) > 1 AS within_page,
        collision_id IS NOT NULL AND page_no > min(page_no) OVER same_id AS seen_before,
        CASE WHEN collision_id IS NOT NULL THEN min(page_no) OVER same_id END AS first_page_no
    FROM crashes
    WINDOW same_id AS (PARTITION BY collision_id)
),
keyed_vehicles AS (
    SELECT * EXCLUDE (page_no, crash_date, crash_time) RENAME (
            contributing_factor_1 AS vehicle_contributing_factor_1,
            contributing_factor_2 AS vehicle_contributing_factor_2
        ),
        coalesce(collision_id, 'nan') || '_' || coalesce(unique_id, 'nan') AS merge_key_vehicle
    FROM vehicles
),
kept_vehicles AS (FROM keyed_vehicles QUALIFY row_no = min(row_no) OVER (PARTITION BY merge_key_vehicle)),
parsed_persons AS (
    SELECT *,
        CASE WHEN regexp_matches(vehicle_id, '[^\pZ\t-\r\x85]') THEN nullif(vehicle_id, 'NULL') END AS rode_in,
        CASE WHEN regexp_full_match(person_age, ' *\d+ *') AND try_cast(person_age AS INT) <= 120
            THEN person_age::INT END AS age
    FROM persons
),
lost_children AS (
    WITH seats AS (
        SELECT collision_id,
            CASE WHEN regexp_matches(unique_id, '[^\pZ\t-\r\x85]') THEN nullif(unique_id, 'NULL') END AS rode_in
        FROM (SELECT DISTINCT collision_id FROM crashes) LEFT JOIN kept_vehicles USING (collision_id)
    )
    SELECT 'vehicles' AS table_name, row_no, collision_id, unique_id, vehicle_id, 'no_crash' AS reason
    FROM kept_vehicles ANTI JOIN crashes USING (collision_id)
    UNION ALL
    SELECT 'persons', row_no, collision_id, unique_id, vehicle_id,
        CASE WHEN NOT EXISTS (FROM crashes WHERE collision_id = p.collision_id) THEN 'no_crash'
            WHEN rode_in IS NULL THEN 'no_vehicle_id' ELSE 'unknown_vehicle' END
    FROM parsed_persons AS p
    ANTI JOIN seats ON seats.collision_id = p.collision_id AND seats.rode_in IS NOT DISTINCT FROM p.rode_in
),
-- The feed.
responses AS (
    SELECT *,
        CASE WHEN http_status = 200 AND try(json_type(body)) = 'ARRAY'
            AND list_has_all(['OBJECT'], try(json_type(body, '$[*]'))) THEN json_extract(body, '$[*]') END AS records,
        arg_min(page_limit, fetch_id) OVER (PARTITION BY pull_id, dataset) AS page_size
    FROM feed_pages
),
feed_records AS (
    SELECT dataset, pull_id, page_offset, fetch_id,
        generate_subscripts(records, 1)::INT - 1 AS record_pos, unnest(records) AS record
    FROM responses
),
fetched_cells AS (
    SELECT dataset, fetch_id, record_pos, column_name, column_pos, record ->> column_name AS value
    FROM feed_records JOIN source_columns ON table_name = dataset
),
pinned_records AS (
    SELECT dataset, fetch_id, record_pos, list(value ORDER BY column_pos) AS field_values
    FROM fetched_cells
    GROUP BY ALL
),
fetched_crashes AS (
    FROM (SELECT * EXCLUDE (dataset, column_pos) FROM fetched_cells WHERE dataset = 'crashes')
    PIVOT (first(value) FOR column_name IN (
        crash_date, crash_time, borough, zip_code, latitude, longitude, location, on_street_name, off_street_name,
        cross_street_name, number_of_persons_injured, number_of_persons_killed, number_of_pedestrians_injured,
        number_of_pedestrians_killed, number_of_cyclist_injured, number_of_cyclist_killed,
        number_of_motorist_injured, number_of_motorist_killed, contributing_factor_vehicle_1,
        contributing_factor_vehicle_2, contributing_factor_vehicle_3, contributing_factor_vehicle_4,
        contributing_factor_vehicle_5, collision_id, vehicle_type_code1, vehicle_type_code2, vehicle_type_code_3,
        vehicle_type_code_4, vehicle_type_code_5
    ))
),
fetched_vehicles AS (
    FROM (SELECT * EXCLUDE (dataset, column_pos) FROM fetched_cells WHERE dataset = 'vehicles')
    PIVOT (first(value) FOR column_name IN (
        unique_id, collision_id, crash_date, crash_time, vehicle_id, state_registration, vehicle_type, vehicle_make,
        vehicle_model, vehicle_year, travel_direction, vehicle_occupants, driver_sex, driver_license_status,
        driver_license_jurisdiction, pre_crash, point_of_impact, vehicle_damage, vehicle_damage_2, vehicle_damage_3,
        public_property_damage, public_property_damage_type, contributing_factor_1, contributing_factor_2
    ))
),
fetched_persons AS (
    FROM (SELECT * EXCLUDE (dataset, column_pos) FROM fetched_cells WHERE dataset = 'persons')
    PIVOT (first(value) FOR column_name IN (
        unique_id, collision_id, crash_date, crash_time, person_id, person_type, vehicle_id, person_age, ejection,
        emotional_status, bodily_injury, position_in_vehicle, safety_equipment, ped_location, ped_action, complaint,
        ped_role, contributing_factor_1, contributing_factor_2, person_sex
    ))
),
-- The wide table, once for each source: the landed tables, the feed, and the first followed by the second.
sources(source, fetched) AS (VALUES ('landed', false), ('feed', true), ('both', false), ('both', true)),
crash_vehicle_rows AS (
    WITH crash_rows AS (
        SELECT *, [*COLUMNS('^contributing_factor')] AS factors
        FROM (FROM crashes UNION ALL BY NAME FROM fetched_crashes) JOIN sources ON fetched = (fetch_id IS NOT NULL)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY source, collision_id ORDER BY fetched DESC, fetch_id DESC, record_pos DESC, row_no DESC
        )
    ),
    vehicle_rows AS (
        FROM (FROM vehicles UNION ALL BY NAME FROM fetched_vehicles) JOIN sources ON fetched = (fetch_id IS NOT NULL)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY source, coalesce(collision_id, 'nan') || '_' || coalesce(unique_id, 'nan')
            ORDER BY fetched, fetch_id, record_pos, row_no
        )
    )
    SELECT c.source, moment AS crash_date, c.crash_time,
        COLUMNS('^(borough|zip_code|latitude|longitude|.*_street_name|number_of_.*)$'), c.collision_id,
        coalesce(array_to_string(list_filter(
            stripped, lambda x, i: lower(x) NOT IN ('', 'unspecified', 'nan') AND list_position(stripped, x) = i
        ), ', '), '') AS event_collision_factors,
        v.* EXCLUDE (row_no, page_no, collision_id, crash_date, crash_time, fetch_id, record_pos, source, fetched)
        RENAME (
            contributing_factor_1 AS vehicle_contributing_factor_1,
            contributing_factor_2 AS vehicle_contributing_factor_2
        ),
        coalesce(c.collision_id, 'nan') || '_'
            || if(regexp_matches(unique_id, '[^\pZ\t-\r\x85]'), unique_id, 'NULL') AS merge_key_vehicle
    FROM (
        SELECT *, [regexp_replace(x, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') FOR x IN factors] AS stripped
        FROM crash_rows
    ) AS c
    LEFT JOIN dates ON raw = c.crash_date
    LEFT JOIN vehicle_rows AS v ON v.source = c.source AND v.collision_id = c.collision_id
),
wide_rows AS (
    WITH person_rows AS (
        SELECT * EXCLUDE (row_no, page_no, crash_date, crash_time, fetch_id, record_pos, fetched) RENAME (
                unique_id AS unique_id_person, collision_id AS collision_id_person, vehicle_id AS vehicle_id_person,
                contributing_factor_1 AS person_contributing_factor_1,
                contributing_factor_2 AS person_contributing_factor_2
            ),
            coalesce(collision_id, 'nan') || '_'
                || if(regexp_matches(vehicle_id, '[^\pZ\t-\r\x85]'), vehicle_id, 'NULL') AS merge_key_person
        FROM (FROM persons UNION ALL BY NAME FROM fetched_persons) JOIN sources ON fetched = (fetch_id IS NOT NULL)
    )
    SELECT cv.*, p.* EXCLUDE (source)
    FROM crash_vehicle_rows AS cv
    LEFT JOIN person_rows AS p
        ON p.source = cv.source AND collision_id_person = collision_id AND merge_key_person = merge_key_vehicle
),
-- The geocoder.
calls AS (
    SELECT *,
        [latitude, longitude, borough, zip_code, on_street_name, off_street_name, cross_street_name] AS request,
        row_number() OVER (PARTITION BY request ORDER BY call_id) AS attempt,
        [regexp_replace(x, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')
            FOR x IN string_split(regexp_replace(reply_text, '(?s)^[ \t-\r]*\((.*)\)[ \t-\r]*$', '\1'), ',')] AS items,
        CASE WHEN len(items) = 2 AND list_bool_and([x = 'None' OR (
            regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(x AS DOUBLE))
        ) FOR x IN items]) THEN [try_cast(x AS DOUBLE) FOR x IN items] END AS pair
    FROM geocoder_calls
),
deciding_calls AS (
    SELECT *, min(call_id) OVER same_request AS first_call_id
    FROM calls
    WHERE attempt <= 3
    WINDOW same_request AS (PARTITION BY request)
    QUALIFY attempt = coalesce(
        min(attempt) FILTER (http_status IS DISTINCT FROM 429) OVER same_request, max(attempt) OVER same_request
    )
),
unplaced_crashes AS (
    SELECT row_no,
        [latitude, longitude, borough, zip_code, on_street_name, off_street_name, cross_street_name] AS request
    FROM first_crashes
    WHERE NOT usable
)
