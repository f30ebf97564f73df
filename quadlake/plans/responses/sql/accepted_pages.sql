-- uses: counted_pages, attempts
SELECT source, request_key, page, p.response_id, p.requested_at,
       length(p.body) AS body_length,
       count(*) FILTER (a.response_id < p.response_id) AS failures_before,
       count(*) FILTER (a.response_id > p.response_id AND a.usable) AS later_usable
FROM counted_pages p JOIN attempts a USING (source, request_key, page)
GROUP BY ALL
