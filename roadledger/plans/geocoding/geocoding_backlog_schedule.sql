SELECT first_row_no, n_crashes, count(call_id) AS n_failed_calls,
    row_number() OVER (ORDER BY first_row_no) AS queue_pos, (queue_pos + 249) // 250 AS quota_day
FROM (SELECT request, min(row_no) AS first_row_no, count(*) AS n_crashes FROM unplaced_crashes GROUP BY request)
LEFT JOIN calls USING (request)
GROUP BY first_row_no, n_crashes
HAVING count(*) FILTER (http_status = 200) = 0
