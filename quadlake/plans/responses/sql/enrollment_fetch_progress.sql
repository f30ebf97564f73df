-- uses: enrollment_pages
WITH steps AS (
    SELECT min(requested_at) AS moment, true AS is_start FROM enrollment_pages GROUP BY request_key
    UNION ALL
    SELECT min(requested_at), false FROM enrollment_pages WHERE NOT has_next GROUP BY request_key
), by_minute AS (
    SELECT date_trunc('minute', moment) AS minute_start,
           count(*) FILTER (is_start) AS started, count(*) FILTER (NOT is_start) AS completed
    FROM steps
    GROUP BY ALL
)
SELECT *, (sum(started) OVER so_far)::BIGINT AS started_total,
       (sum(completed) OVER so_far)::BIGINT AS completed_total
FROM by_minute
WINDOW so_far AS (ORDER BY minute_start)
