SELECT first_call_id, attempt::INT AS attempts, http_status AS last_status,
    CASE http_status WHEN 200 THEN 'answered' WHEN 429 THEN 'rate_limited' ELSE 'error' END AS outcome,
    60 * if(http_status = 429, attempts, attempts - 1) AS wait_seconds,
    CASE WHEN http_status = 200 THEN reply_text END AS reply_text
FROM deciding_calls
