SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY fetch_id, record_pos) - 1 AS row_no,
    fetch_id AS page_no, field_values
FROM pinned_records
