-- uses: course_usage_daily, written_courses
SELECT *
FROM course_usage_daily
WHERE usage_date IS NOT NULL AND views IS NOT NULL AND participations IS NOT NULL
  AND course_id IN (SELECT course_id FROM written_courses WHERE workflow_state = 'available')
