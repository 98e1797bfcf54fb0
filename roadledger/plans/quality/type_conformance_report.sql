WITH checked AS (
    SELECT table_name, column_name,
        CASE WHEN column_name = 'crash_date' THEN 'date' WHEN column_name = 'crash_time' THEN 'time'
            WHEN column_name IN ('latitude', 'longitude') THEN 'decimal'
            WHEN column_name IN ('collision_id', 'unique_id', 'vehicle_year', 'vehicle_occupants', 'person_age')
                OR column_name LIKE 'number_of%' OR (table_name = 'persons' AND column_name = 'vehicle_id')
                THEN 'integer' END AS expected_type
    FROM source_columns
    WHERE expected_type IS NOT NULL
),
judged AS (
    SELECT *,
        value IS NOT NULL AND CASE expected_type
            WHEN 'date' THEN value NOT IN (SELECT raw FROM dates WHERE moment IS NOT NULL)
            WHEN 'time' THEN value NOT IN (SELECT raw FROM times WHERE clock IS NOT NULL)
            WHEN 'decimal' THEN as_decimal IS NULL ELSE as_integer IS NULL END AS invalid
    FROM checked LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name, expected_type, count(value) AS n_non_null, count(*) FILTER (invalid) AS n_invalid,
    n_invalid = 0 AS conforms, arg_min(value, row_no) FILTER (invalid) AS first_invalid
FROM judged
GROUP BY table_name, column_name, expected_type
