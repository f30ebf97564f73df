-- The exact counts that approx_student_reach estimates.
-- uses: active_students, course_listing
SELECT CASE WHEN term_id IS NULL AND account_id IS NULL THEN 'all'
            WHEN account_id IS NULL THEN 'term'
            WHEN term_id IS NULL THEN 'account'
            ELSE 'term_account' END AS level,
       term_id, account_id, count(*) AS enrollments, count(DISTINCT user_id) AS students
FROM active_students JOIN course_listing USING (course_id)
WHERE term_id IS NOT NULL AND account_id IS NOT NULL
GROUP BY CUBE (term_id, account_id)
HAVING count(*) > 0
