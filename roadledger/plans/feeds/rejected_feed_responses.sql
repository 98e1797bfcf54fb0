SELECT fetch_id, pull_id, dataset, page_offset, http_status,
    CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status <> 200 THEN 'http_error'
        WHEN regexp_matches(body, '[^\pZ\t-\r\x85]') THEN 'not_an_array_of_objects' ELSE 'empty_body' END AS reason,
    count(records) OVER (PARTITION BY pull_id, dataset, page_offset) > 0 AS recovered
FROM responses
QUALIFY records IS NULL
