-- uses: media_course_links
WITH RECURSIVE neighbours AS MATERIALIZED (
    SELECT DISTINCT a.course_id, b.course_id AS neighbour
    FROM media_course_links a JOIN media_course_links b USING (media_id)
), reached AS (
    SELECT course_id AS origin, course_id FROM neighbours
    GROUP BY course_id HAVING min(neighbour) = course_id
    UNION
    SELECT origin, neighbour FROM reached JOIN neighbours USING (course_id)
), members AS (
    SELECT course_id, min(origin) AS group_id FROM reached GROUP BY course_id
), sizes AS (
    SELECT group_id, count(DISTINCT course_id) AS group_courses,
           count(DISTINCT media_id) AS group_media
    FROM members JOIN media_course_links USING (course_id)
    GROUP BY group_id
)
SELECT course_id, group_id, group_courses, group_media FROM members JOIN sizes USING (group_id)
