-- uses: judged_events
SELECT event_time::DATE AS event_date,
       coalesce(fault, CASE WHEN in_period THEN 'counted' ELSE 'out_of_period' END) AS outcome,
       count(*) AS row_count, count(DISTINCT event_id) AS event_ids
FROM judged_events
GROUP BY ALL
