-- uses: counted_pages, published_backfill_worklist, retry_worklist
WITH pages AS (
    SELECT request_key, page, next_url, (body ->> '$.events') IS NULL AS no_events,
           json_extract(body, '$.events[*]')[
               list_position(body ->> '$.events[*].event_type', 'published')] AS event
    FROM counted_pages WHERE source = 'audit'
), numbers AS (
    SELECT course_id, 1 AS number, NULL AS link FROM published_backfill_worklist
    UNION ALL
    SELECT course_id, page + 1, next_url
    FROM published_backfill_worklist JOIN pages ON request_key = course_id::VARCHAR AND page >= 1
), stops AS (
    SELECT course_id, number, link, event, p.page IS NULL AS missing,
           CASE WHEN (event ->> '$.links.course') = course_id::VARCHAR
                 AND (event ->> 'created_at') SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ'
                THEN try_strptime(event ->> 'created_at', '%Y-%m-%dT%H:%M:%SZ') END AS published_at
    FROM numbers LEFT JOIN pages p ON request_key = course_id::VARCHAR AND p.page = number
    WHERE p.page IS NULL OR event IS NOT NULL OR no_events OR next_url IS NULL
    QUALIFY row_number() OVER (PARTITION BY course_id ORDER BY number) = 1
)
SELECT course_id,
       CASE WHEN missing AND decision = 'exhausted' THEN 'exhausted'
            WHEN missing THEN 'continue'
            WHEN published_at IS NOT NULL THEN 'dated'
            WHEN event IS NOT NULL THEN 'bad_event'
            ELSE 'ended' END AS state,
       number AS page, published_at,
       CASE WHEN missing THEN coalesce(link, 'https://lms.campus.example/api/v1/audit/course/courses/'
                                             || course_id || '?per_page=100') END AS resume_url
FROM stops LEFT JOIN retry_worklist r
  ON r.source = 'audit' AND r.request_key = course_id::VARCHAR AND r.page = number
