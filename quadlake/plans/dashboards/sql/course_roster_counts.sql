-- uses: course_listing, enrollment_flatten
SELECT course_id, term_id, count(*) AS enrollments,
       count(DISTINCT user_id)
           FILTER (e.workflow_state = 'active' AND role_type = 'StudentEnrollment') AS students,
       count(DISTINCT user_id)
           FILTER (e.workflow_state = 'active' AND role_type = 'TeacherEnrollment') AS teachers,
       count(DISTINCT section_id) AS sections,
       students / nullif(teachers, 0) AS students_per_teacher
FROM course_listing JOIN enrollment_flatten e USING (course_id)
WHERE term_id IN (SELECT term_id FROM term_objects)
GROUP BY course_id, term_id
HAVING bool_or(role_type IN ('StudentEnrollment', 'TeacherEnrollment'))
