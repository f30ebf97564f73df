-- uses: course_records
SELECT course_id, sis_id, name, account_id, term_id, created_at, workflow_state
FROM course_records
WHERE course_id IS NOT NULL AND total_students > 0
QUALIFY row_number() OVER (PARTITION BY course_id ORDER BY response_id DESC, place DESC) = 1
