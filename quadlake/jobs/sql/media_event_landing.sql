SELECT event_time::DATE AS event_date,
       CASE WHEN stored_at <= TIMESTAMP '2020-03-20 06:00' THEN 1
            WHEN stored_at <= TIMESTAMP '2020-04-10 06:00' THEN 2
            WHEN stored_at <= TIMESTAMP '2020-04-30 06:00' THEN 3
            ELSE 4 END AS run,
       count(*) AS row_count, count(DISTINCT event_id) AS event_ids,
       coalesce(sum(length(event)), 0)::BIGINT AS event_length, max(stored_at) AS last_stored_at
FROM media_events
GROUP BY ALL
