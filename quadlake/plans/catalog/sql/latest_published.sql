-- uses: counted_pages
SELECT (item ->> '$.links.course')::BIGINT AS course_id,
       CASE WHEN (item ->> 'created_at') SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ'
            THEN try_strptime(item ->> 'created_at', '%Y-%m-%dT%H:%M:%SZ') END AS published_at,
       page
FROM (SELECT response_id, page, unnest(items) AS item, generate_subscripts(items, 1) AS place
      FROM (SELECT *, body -> '$.events[*]' AS items FROM counted_pages WHERE source = 'audit'))
WHERE (item ->> 'event_type') = 'published' AND course_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY course_id ORDER BY response_id, place) = 1
