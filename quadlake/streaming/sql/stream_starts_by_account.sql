-- uses: video_starts
SELECT account_id, event_date, count(*) AS starts, max(event_time) AS last_start_at
FROM video_starts LEFT JOIN stored_courses USING (course_id)
GROUP BY ALL
