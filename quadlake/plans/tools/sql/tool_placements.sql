-- uses: placement_course_scope, tool_tabs
SELECT row_number() OVER (ORDER BY origin DESC, course_id, page, place) AS placement_id,
       course_id, account_id, course_name, type_id, label
FROM placement_course_scope JOIN tool_tabs ON request_key = course_id::VARCHAR
WHERE NOT hidden AND type_id IN (SELECT type_id FROM tool_types)
