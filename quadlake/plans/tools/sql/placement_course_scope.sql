-- uses: course_records
WITH listed AS (
    SELECT course_id, account_id, name AS course_name, 'term' AS origin
    FROM course_records
    WHERE course_id IS NOT NULL AND published AND term_id IN (SELECT term_id FROM term_objects)
    QUALIFY row_number() OVER (PARTITION BY course_id ORDER BY response_id DESC, place DESC) = 1
)
SELECT * FROM listed
UNION
SELECT course_id, account_id, name, 'extra' FROM extra_courses ANTI JOIN listed USING (course_id)
