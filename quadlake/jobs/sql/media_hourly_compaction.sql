-- uses: media_hourly_incremental_load
SELECT event_hour_utc, course_id, min(id) AS id,
       max(event_time_utc_latest) AS event_time_utc_latest,
       sum(event_count)::BIGINT AS event_count, count(*) AS merged_rows
FROM media_hourly_incremental_load
GROUP BY event_hour_utc, course_id
