-- uses: video_starts
SELECT event_hour_utc, course_id, max(event_time) AS event_time_utc_latest, count(*) AS event_count
FROM video_starts
WHERE in_period
GROUP BY ALL
