WITH days AS (
    SELECT raw, moment IS NOT NULL AS is_usual,
        coalesce(moment, CASE WHEN regexp_full_match(raw, ' *\d\d/\d\d/\d{4} *') AND raw NOT LIKE '%/0000%'
            THEN try_strptime(trim(raw, ' '), '%m/%d/%Y') END)::DATE AS day
    FROM dates
),
readings AS (
    SELECT collision_id, is_own, is_usual, day, left(clock::VARCHAR, 5) AS minute
    FROM (
        SELECT collision_id, crash_date, crash_time, true AS is_own FROM current_crashes
        UNION ALL SELECT collision_id, crash_date, crash_time, false FROM vehicles
        UNION ALL SELECT collision_id, crash_date, crash_time, false FROM persons
    )
    LEFT JOIN days ON days.raw = crash_date
    LEFT JOIN times ON times.raw = crash_time
),
best_days AS (
    SELECT collision_id, day, if(is_own, if(bool_or(is_usual), 'own', 'other_format'), 'children') AS source
    FROM readings WHERE day IS NOT NULL GROUP BY collision_id, is_own, day
    QUALIFY 1 = row_number() OVER (PARTITION BY collision_id ORDER BY is_own DESC, count(*) DESC, day)
),
best_times AS (
    SELECT collision_id, minute, if(is_own, 'own', 'children') AS source
    FROM readings WHERE minute IS NOT NULL GROUP BY collision_id, is_own, minute
    QUALIFY 1 = row_number() OVER (PARTITION BY collision_id ORDER BY is_own DESC, count(*) DESC, minute)
)
SELECT collision_id, best_days.day AS crash_date, coalesce(best_days.source, 'none') AS date_source,
    minute AS crash_time, coalesce(best_times.source, 'none') AS time_source
FROM current_crashes LEFT JOIN best_days USING (collision_id) LEFT JOIN best_times USING (collision_id)
