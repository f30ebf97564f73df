-- uses: meeting_pages
SELECT request_key, total, expected_pages, count(*) FILTER (expected) AS landed_pages,
       (SELECT min(n) FROM generate_series(1, expected_pages) AS numbers(n)
        WHERE n NOT IN (SELECT page FROM meeting_pages same WHERE same.request_key = p.request_key))
           AS first_missing_page,
       coalesce(sum(len(items)) FILTER (expected), 0)::BIGINT AS listed_meetings
FROM meeting_pages p
GROUP BY request_key, total, expected_pages
