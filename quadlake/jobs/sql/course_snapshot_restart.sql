-- uses: published_backfill
SELECT 'after_stop' AS moment, course_id, name, workflow_state, published_at FROM stored_courses
UNION ALL
SELECT 'after_restart', course_id, name, c.workflow_state, published_at
FROM course_listing c JOIN published_backfill USING (course_id)
