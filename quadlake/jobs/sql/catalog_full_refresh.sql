-- uses: written_enrollments, written_usage
SELECT course_id, c.name, term_name, account_name, published_at,
       count(enrollment_id) AS enrollments, count(DISTINCT section_id) AS sections,
       count(DISTINCT section_id) FILTER (s.sis_id IS NOT NULL) AS sis_sections,
       coalesce(any_value(u.usage_rows), 0) AS usage_rows,
       coalesce(any_value(u.views), 0)::BIGINT AS views
FROM written_courses c
LEFT JOIN written_enrollments USING (course_id)
LEFT JOIN written_sections s USING (section_id)
LEFT JOIN (SELECT course_id, count(*) AS usage_rows, sum(views) AS views
           FROM written_usage GROUP BY course_id) u USING (course_id)
GROUP BY ALL
