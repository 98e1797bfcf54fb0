WITH parsed AS (
    SELECT collision_id,
        [CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(x AS DOUBLE)) THEN x::DOUBLE END
            FOR x IN [latitude, longitude, try(location ->> 'latitude'), try(location ->> 'longitude')]] AS numbers
    FROM current_crashes
)
SELECT CASE WHEN list_count(numbers) = 4 THEN if(numbers[:2] = numbers[3:], 'same', 'different')
        WHEN list_count(numbers[:2]) = 2 THEN 'only_in_columns'
        WHEN list_count(numbers[3:]) = 2 THEN 'only_in_location' ELSE 'neither' END AS agreement,
    count(*) AS n_crashes, min(collision_id) AS example_collision_id
FROM parsed
GROUP BY agreement
