-- uses: loaded_starts
SELECT row_number() OVER (ORDER BY run, max(event_time), course_id) AS id, run, event_hour_utc,
       course_id, max(event_time) AS event_time_utc_latest, count(*) AS event_count
FROM loaded_starts
GROUP BY run, event_hour_utc, course_id
