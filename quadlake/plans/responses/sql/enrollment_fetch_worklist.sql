-- uses: course_listing, enrollment_page_assembly, enrollment_pages
WITH unfinished AS (
    SELECT course_id, a.pages,
           (SELECT count(DISTINCT response_id) FROM response_log r
            WHERE source = 'enrollments' AND r.request_key = course_id::VARCHAR) AS tries,
           (SELECT min(n) FROM generate_series(1, coalesce(a.pages, 0) + 1) AS numbers(n)
            WHERE n NOT IN (SELECT page FROM enrollment_pages p
                            WHERE p.request_key = course_id::VARCHAR))::INT AS resume_page
    FROM course_listing
    LEFT JOIN enrollment_page_assembly a ON a.request_key = course_id::VARCHAR
    WHERE a.complete IS NOT TRUE
)
SELECT course_id,
       CASE WHEN pages > 0 THEN 'in_progress' WHEN tries > 0 THEN 'stalled' ELSE 'unstarted' END
           AS state,
       tries AS attempts, resume_page,
       CASE WHEN resume_page > 1 THEN p.end_cursor END AS resume_cursor
FROM unfinished
LEFT JOIN enrollment_pages p ON p.request_key = course_id::VARCHAR AND p.page = resume_page - 1
