-- uses: tool_placements
SELECT type_id, description, count(placement_id) AS placements,
       count(DISTINCT course_id) AS courses, min(placement_id) AS first_placement_id,
       CASE WHEN placements > 0 THEN 'blocked' ELSE 'deletable' END AS verdict
FROM tool_types LEFT JOIN tool_placements USING (type_id)
GROUP BY type_id, description
