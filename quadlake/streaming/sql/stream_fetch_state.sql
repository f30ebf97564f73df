-- uses: attempts
SELECT source, request_key, count(*) AS attempts,
       count(DISTINCT page) FILTER (usable) AS good_pages,
       count(DISTINCT page) - good_pages AS failing_pages,
       arg_max(status, response_id) AS last_status,
       arg_max(requested_at, response_id) AS last_requested_at
FROM attempts
GROUP BY source, request_key
