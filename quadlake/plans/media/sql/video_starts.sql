-- The events that start a video in a course, at any time.
-- uses: judged_events
SELECT *, strftime(event_time, '%Y-%m-%d %H') AS event_hour_utc, event_time::DATE AS event_date
FROM judged_events
WHERE fault IS NULL
