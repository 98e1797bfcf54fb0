WITH chosen AS (
    SELECT min(fetch_id) AS fetch_id
    FROM responses
    WHERE dataset = 'crashes' AND records IS NOT NULL AND page_offset BETWEEN 0 AND 499
    GROUP BY pull_id, page_offset
),
pinned AS (SELECT list(column_name) AS names FROM source_columns WHERE table_name = 'crashes')
SELECT pull_id, row_number() OVER (PARTITION BY pull_id ORDER BY page_offset, record_pos) - 1 AS row_index,
    fetched_crashes.* EXCLUDE (fetch_id, record_pos),
    list_sort([
        field.key || '=' || field.value FOR field IN map_entries(from_json(record, '"MAP(VARCHAR, VARCHAR)"'))
        IF field.value IS NOT NULL AND NOT list_contains(names, field.key)
    ]) AS extra_fields
FROM fetched_crashes JOIN feed_records USING (fetch_id, record_pos) JOIN chosen USING (fetch_id), pinned
