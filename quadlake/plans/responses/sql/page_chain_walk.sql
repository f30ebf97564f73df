-- uses: counted_pages
WITH RECURSIVE linked AS MATERIALIZED (
    SELECT a.source, a.request_key, a.page, a.next_url, min(b.page) AS next_page,
           count(*) OVER (PARTITION BY a.source, a.request_key) AS all_pages
    FROM counted_pages a
    LEFT JOIN counted_pages b
        ON a.source = b.source AND a.request_key = b.request_key AND a.next_url = b.url
    WHERE a.source IN ('courses', 'enrollments', 'audit')
    GROUP BY a.source, a.request_key, a.page, a.next_url
), walk AS (
    SELECT *, [page] AS visited FROM linked WHERE page = 1
    UNION ALL
    SELECT l.*, list_append(w.visited, l.page)
    FROM walk w
    JOIN linked l ON l.source = w.source AND l.request_key = w.request_key AND l.page = w.next_page
    WHERE NOT list_contains(w.visited, l.page)
)
SELECT source, request_key,
       CASE WHEN next_url IS NULL THEN 'complete'
            WHEN next_page IS NULL THEN 'broken'
            ELSE 'loop' END AS outcome,
       len(visited) AS reached_pages, page AS last_page,
       all_pages - len(visited) AS unreached_pages
FROM walk
QUALIFY row_number() OVER (PARTITION BY source, request_key ORDER BY len(visited) DESC) = 1
