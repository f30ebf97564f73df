-- uses: course_listing, latest_published
SELECT c.course_id, c.workflow_state, coalesce(s.published_at, a.published_at) AS published_at,
       CASE WHEN s.published_at IS NOT NULL THEN 'stored'
            WHEN a.published_at IS NOT NULL THEN 'audit'
            ELSE 'none' END AS origin
FROM course_listing c
LEFT JOIN stored_courses s ON s.course_id = c.course_id AND s.workflow_state = 'available'
LEFT JOIN latest_published a ON a.course_id = c.course_id AND c.workflow_state = 'available'
