SELECT table_name, column_name,
    CASE WHEN bool_and(as_integer IS NOT NULL) FILTER (present) THEN 'integer'
        WHEN bool_and(as_decimal IS NOT NULL) FILTER (present) THEN 'decimal' ELSE 'text' END AS inferred_type,
    count(row_no) AS n_rows, count(*) FILTER (present) AS n_non_null
FROM source_columns
LEFT JOIN (
    SELECT *, value NOT IN ('', 'NULL', 'null', 'NaN', 'nan', 'NA', 'N/A', 'n/a', 'None') AS present FROM cells
) USING (table_name, column_name)
GROUP BY table_name, column_name
