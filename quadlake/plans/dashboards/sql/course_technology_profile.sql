-- uses: course_totals, media_course_links, media_started_hourly, meeting_history
SELECT *, CASE WHEN starts > 0 AND meetings > 0 THEN 'both'
               WHEN starts > 0 THEN 'video'
               WHEN meetings > 0 THEN 'meetings'
               ELSE 'neither' END AS mode
FROM (SELECT course_id, term_id, account_id, students, views, participations,
             (SELECT count(DISTINCT media_id) FROM media_course_links l
              WHERE l.course_id = c.course_id) AS media,
             (SELECT coalesce(sum(event_count), 0)::BIGINT FROM media_started_hourly h
              WHERE h.course_id = c.course_id) AS starts,
             (SELECT count(DISTINCT type_id) FROM tool_placements p
              WHERE p.course_id = c.course_id) AS tools,
             (SELECT count(DISTINCT (meeting_id, start_time))
              FROM meeting_history JOIN tool_placements p USING (placement_id)
              WHERE p.course_id = c.course_id AND meeting_id IS NOT NULL
                AND start_time IS NOT NULL) AS meetings
      FROM course_totals c)
