-- uses: video_starts
SELECT event_hour_utc, course_id, max(event_time) AS event_time_utc_latest, count(*) AS event_count,
       min(run) AS first_run, max(run) AS last_run
FROM (SELECT *, CASE WHEN stored_at <= '2020-03-20 06:00:00' AND event_time < '2020-03-20' THEN 1
                     WHEN stored_at <= '2020-04-10 06:00:00' AND event_time < '2020-04-10' THEN 2
                     WHEN stored_at <= '2020-04-30 06:00:00' THEN 3 END AS run
      FROM video_starts
      WHERE in_period)
WHERE run IS NOT NULL
GROUP BY event_hour_utc, course_id
