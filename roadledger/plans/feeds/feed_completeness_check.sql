WITH RECURSIVE pages AS (
    SELECT pull_id, dataset, page_offset, page_limit, page_size, len(records) AS n
    FROM responses
    WHERE records IS NOT NULL
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY pull_id, dataset, page_offset)
),
walk AS (
    SELECT DISTINCT pull_id, dataset, 0::BIGINT AS page_offset FROM responses
    UNION ALL
    SELECT pull_id, dataset, page_offset + page_size
    FROM walk JOIN pages USING (pull_id, dataset, page_offset)
    WHERE n > 0 AND page_size > 0
),
stops AS (
    SELECT pull_id, dataset, page_offset, coalesce(n = 0 AND page_size > 0, false) AS complete
    FROM (SELECT pull_id, dataset, max(page_offset) AS page_offset FROM walk GROUP BY ALL)
    LEFT JOIN pages USING (pull_id, dataset, page_offset)
),
contents AS (
    SELECT pull_id, dataset, sum(n) AS n_all, count(*) FILTER (n > 0 AND n < page_limit) AS n_short,
        min(page_offset) FILTER (n = 0) AS end_offset
    FROM pages
    GROUP BY ALL
)
SELECT pull_id, dataset, count(*) AS n_responses, count(*) - count(records) AS n_failed,
    coalesce(n_all, 0)::BIGINT AS n_records, coalesce(n_short, 0) AS n_short_pages, end_offset, complete,
    CASE WHEN NOT complete THEN stops.page_offset END AS resume_offset
FROM responses JOIN stops USING (pull_id, dataset) LEFT JOIN contents USING (pull_id, dataset)
GROUP BY ALL
