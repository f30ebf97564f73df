-- uses: course_listing, active_students
SELECT term_id, courses, unavailable_courses, count(*) AS students
FROM (SELECT term_id, count(DISTINCT course_id) AS courses,
             count(DISTINCT course_id) FILTER (workflow_state IS DISTINCT FROM 'available')
                 AS unavailable_courses
      FROM active_students JOIN course_listing USING (course_id)
      WHERE term_id IS NOT NULL
      GROUP BY term_id, user_id)
GROUP BY ALL
