-- Every element of the course listing pages.
-- uses: counted_pages
SELECT response_id, place,
       (item ->> 'id')::BIGINT AS course_id,
       item ->> 'sis_course_id' AS sis_id,
       item ->> 'name' AS name,
       (item ->> 'account_id')::BIGINT AS account_id,
       (item ->> 'enrollment_term_id')::BIGINT AS term_id,
       CASE WHEN (item ->> 'created_at') SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ'
            THEN try_strptime(item ->> 'created_at', '%Y-%m-%dT%H:%M:%SZ') END AS created_at,
       item ->> 'workflow_state' AS workflow_state,
       (item ->> 'published')::BOOLEAN AS published,
       coalesce((item ->> 'total_students')::BIGINT, 0) AS total_students
FROM (SELECT response_id, unnest(items) AS item, generate_subscripts(items, 1) AS place
      FROM (SELECT *, body -> '$[*]' AS items FROM counted_pages WHERE source = 'courses'))
