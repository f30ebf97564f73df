-- uses: tool_tabs
SELECT type_id AS tool_id, type_id IN (SELECT type_id FROM tool_types) AS supported,
       count(*) AS tabs, count(*) FILTER (hidden) AS hidden_tabs,
       count(DISTINCT request_key) FILTER (NOT hidden) AS visible_courses,
       (SELECT label FROM tool_tabs same WHERE same.type_id = t.type_id AND label IS NOT NULL
        GROUP BY label ORDER BY count(*) DESC, label LIMIT 1) AS common_label
FROM tool_tabs t
GROUP BY type_id
