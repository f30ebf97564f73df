-- uses: meeting_history, tool_placements
SELECT account_id, date_trunc('week', start_time)::DATE AS week_start,
       count(DISTINCT (course_id, meeting_id, start_time)) AS meetings,
       count(DISTINCT host_id) AS hosts, count(DISTINCT course_id) AS courses,
       count(DISTINCT course_id) FILTER (start_time = earliest) AS new_courses
FROM (SELECT *, min(start_time) OVER (PARTITION BY course_id) AS earliest
      FROM meeting_history JOIN tool_placements USING (placement_id)
      WHERE account_id IS NOT NULL AND meeting_id IS NOT NULL AND start_time IS NOT NULL)
GROUP BY ALL
