-- uses: enrollment_flatten, written_courses, written_sections
SELECT *
FROM enrollment_flatten
WHERE user_id IS NOT NULL AND length(role_type) <= 25 AND length(workflow_state) <= 25
  AND course_id IN (SELECT course_id FROM written_courses)
  AND section_id IN (SELECT section_id FROM written_sections)
