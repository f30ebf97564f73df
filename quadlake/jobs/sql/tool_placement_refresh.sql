-- uses: tool_placements, meeting_history
SELECT p.placement_id, course_id, account_id, course_name, type_id, count(m.id) AS meetings,
       count(DISTINCT host_id) AS hosts, max(start_time) AS last_meeting_at
FROM tool_placements p
LEFT JOIN meeting_history m
    ON m.placement_id = p.placement_id AND length(meeting_id) <= 100 AND length(host_id) <= 100
   AND start_time IS NOT NULL
WHERE account_id IS NOT NULL AND coalesce(length(course_name), 0) <= 200
GROUP BY ALL
