-- Each listed course with its students and its site activity.
-- uses: course_listing, active_students, course_usage_daily
SELECT *,
       (SELECT count(DISTINCT user_id) FROM active_students s WHERE s.course_id = c.course_id)
           AS students,
       (SELECT coalesce(sum(views), 0)::BIGINT FROM course_usage_daily u
        WHERE u.course_id = c.course_id) AS views,
       (SELECT coalesce(sum(participations), 0)::BIGINT FROM course_usage_daily u
        WHERE u.course_id = c.course_id) AS participations
FROM course_listing c
