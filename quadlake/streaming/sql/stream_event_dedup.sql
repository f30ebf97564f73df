SELECT event_time::DATE AS event_date, type, action, count(*) AS events,
       count(DISTINCT object_id) AS media, max(event_time) AS last_event_time
FROM (SELECT DISTINCT * EXCLUDE (stored_at) FROM media_events)
GROUP BY ALL
