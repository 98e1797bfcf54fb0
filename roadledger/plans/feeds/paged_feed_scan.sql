WITH RECURSIVE pages AS (
    FROM (FROM responses QUALIFY row_number() OVER (PARTITION BY pull_id, dataset, page_offset ORDER BY fetch_id) <= 3)
    WHERE records IS NOT NULL AND page_size > 0
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY pull_id, dataset, page_offset)
),
walk AS (
    SELECT pull_id, dataset, page_offset, fetch_id, len(records) AS n_records FROM pages WHERE page_offset = 0
    UNION ALL
    SELECT pull_id, dataset, pages.page_offset, pages.fetch_id, len(records)
    FROM walk JOIN pages USING (pull_id, dataset)
    WHERE n_records > 0 AND pages.page_offset = walk.page_offset + page_size
)
SELECT pull_id, dataset, page_offset, record_pos,
    record ->> 'collision_id' AS collision_id, record ->> 'unique_id' AS unique_id,
    record ->> 'crash_date' AS crash_date
FROM feed_records
SEMI JOIN (FROM walk QUALIFY min(n_records) OVER (PARTITION BY pull_id, dataset) = 0) USING (fetch_id)
