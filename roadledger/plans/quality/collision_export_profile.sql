SELECT column_name,
    CASE WHEN bool_and(regexp_full_match(value, ' *[+-]?\d+ *') AND try_cast(value AS BIGINT) IS NOT NULL)
            FILTER (present) THEN 'integer'
        WHEN bool_and(regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(value AS DOUBLE))) FILTER (present) THEN 'decimal' ELSE 'text' END AS inferred_type,
    count(*) - 1 AS n_rows, count(*) FILTER (present) AS n_non_null
FROM (
    SELECT *, value NOT IN ('', 'NULL', 'null', 'NaN', 'nan', 'NA', 'N/A', 'n/a', 'None') AS present
    FROM (
        SELECT COLUMNS(* EXCLUDE (source))::VARCHAR FROM wide_rows WHERE source = 'landed'
        -- One extra row of nulls lists the columns even if the table is empty.
        UNION ALL BY NAME SELECT NULL AS collision_id
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
GROUP BY column_name
