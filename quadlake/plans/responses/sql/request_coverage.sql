-- uses: attempts, counted_pages, retry_worklist, published_backfill_worklist, tool_placements
WITH needed AS (
    SELECT 'courses' AS source, '1-' || term_id AS request_key FROM term_objects
    UNION SELECT 'accounts', account_id::VARCHAR FROM course_listing WHERE account_id IS NOT NULL
    UNION SELECT 'enrollments', course_id::VARCHAR FROM course_listing
    UNION SELECT 'audit', course_id::VARCHAR FROM published_backfill_worklist
    UNION SELECT 'tabs', course_id::VARCHAR FROM placement_course_scope
    UNION SELECT 'meetings', course_id::VARCHAR FROM tool_placements WHERE upper(label) = 'ZOOM'
    UNION
    SELECT 'activity', course_id::VARCHAR FROM course_listing WHERE workflow_state = 'available'
), ends AS (
    SELECT source, request_key, min(CASE
        WHEN source = 'audit' AND ((body ->> '$.events') IS NULL
             OR list_contains(body ->> '$.events[*].event_type', 'published')) THEN page
        WHEN next_url IS NOT NULL THEN NULL
        WHEN source = 'enrollments' AND 'true' =
             (body ->> '$.data.course.enrollmentsConnection.pageInfo.hasNextPage') THEN NULL
        WHEN source <> 'meetings' THEN page
        WHEN page <> 1 THEN NULL
        WHEN (body ->> '$.result.pageSize')::INT > 0 THEN greatest(
             1, ceil((body ->> '$.result.total')::INT / (body ->> '$.result.pageSize')::INT))
        ELSE 1 END) AS last_page
    FROM counted_pages GROUP BY source, request_key
), whole AS (
    SELECT source, request_key FROM counted_pages JOIN ends USING (source, request_key)
    WHERE page BETWEEN 1 AND last_page
    GROUP BY source, request_key, last_page HAVING count(*) = last_page
    EXCEPT SELECT source, request_key FROM retry_worklist
)
SELECT source, request_key,
       CASE WHEN count(needed.source) = 0 THEN 'unneeded'
            WHEN count(response_id) = 0 THEN 'unrequested'
            WHEN count(whole.source) > 0 THEN 'answered'
            WHEN bool_or(usable) THEN 'partial'
            ELSE 'failed' END AS state
FROM needed FULL JOIN attempts USING (source, request_key) LEFT JOIN whole USING (source, request_key)
GROUP BY source, request_key
