-- uses: course_listing
WITH compared AS (
    SELECT c.*, s.workflow_state AS stored_state,
           (s.workflow_state = 'available' AND s.published_at IS NOT NULL) IS TRUE AS dated
    FROM course_listing c LEFT JOIN stored_courses s USING (course_id)
)
SELECT course_id, term_id,
       CASE WHEN stored_state IS NULL THEN 'new'
            WHEN stored_state <> 'available' THEN 'was_unavailable'
            ELSE 'no_date' END AS reason,
       NOT bool_or(dated) OVER (PARTITION BY term_id) AS term_all_empty
FROM compared
QUALIFY workflow_state = 'available' AND NOT dated
