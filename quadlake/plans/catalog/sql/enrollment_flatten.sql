-- uses: enrollment_records
SELECT enrollment_id, user_id, course_id, section_id, role_type, workflow_state
FROM enrollment_records
WHERE enrollment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY response_id DESC, place DESC) = 1
