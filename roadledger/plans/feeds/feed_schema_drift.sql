WITH entries AS (
    SELECT dataset, fetch_id, unnest(json_keys(record)) AS field, unnest(json_type(record, '$.*')) AS kind
    FROM feed_records
),
pinned_fields AS (SELECT table_name AS dataset, column_name AS field, true AS is_pinned FROM source_columns)
SELECT dataset, field, coalesce(is_pinned, false) AS pinned, coalesce(n_all, 0) AS n_records,
    count(*) FILTER (kind <> 'NULL') AS n_filled, count(*) FILTER (kind NOT IN ('NULL', 'VARCHAR')) AS n_non_string,
    min(fetch_id) FILTER (kind <> 'NULL') AS first_fetch_id, max(fetch_id) FILTER (kind <> 'NULL') AS last_fetch_id
FROM entries
FULL JOIN pinned_fields USING (dataset, field)
LEFT JOIN (SELECT dataset, count(*) AS n_all FROM feed_records GROUP BY ALL) USING (dataset)
WHERE dataset IN ('crashes', 'vehicles', 'persons')
GROUP BY ALL
