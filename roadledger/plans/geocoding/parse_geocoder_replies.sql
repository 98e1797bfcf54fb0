SELECT call_id, pair[1] AS lat, pair[2] AS lon,
    coalesce(['neither', 'one', 'both'][list_count(pair) + 1], 'malformed') AS outcome
FROM calls
WHERE http_status = 200
