SELECT table_name, column_name, column_pos, 'string' AS data_type, count(row_no) AS n_rows, count(value) AS n_non_null,
    count(*) FILTER (regexp_full_match(value, '[\pZ\t-\r\x85]*')) AS n_blank, n_non_null < n_rows AS has_nulls,
    bool_or(has_nulls) OVER (PARTITION BY table_name) AS table_has_nulls
FROM source_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_pos
