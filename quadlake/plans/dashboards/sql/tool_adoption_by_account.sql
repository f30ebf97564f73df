-- uses: placement_course_scope, tool_placements
WITH grouped AS (
    SELECT type_id, coalesce(report_group, 'Ungrouped') AS report_group FROM tool_types
), lines AS (
    SELECT account_id, unnest((SELECT list(DISTINCT report_group) FROM grouped)) AS report_group,
           count(*) AS courses
    FROM placement_course_scope
    WHERE account_id IS NOT NULL
    GROUP BY account_id
)
SELECT account_id, report_group, courses, count(placement_id) AS placements,
       count(DISTINCT course_id) AS adopting_courses, adopting_courses / courses AS adoption_share
FROM lines
LEFT JOIN (SELECT * FROM tool_placements JOIN grouped USING (type_id))
    USING (account_id, report_group)
GROUP BY account_id, report_group, courses
