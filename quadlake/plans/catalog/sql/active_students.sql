-- One row per active student enrollment.
-- uses: enrollment_flatten
SELECT course_id, user_id
FROM enrollment_flatten
WHERE role_type = 'StudentEnrollment' AND workflow_state = 'active' AND user_id IS NOT NULL
