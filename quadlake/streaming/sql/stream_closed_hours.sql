-- uses: stream_media_started_hourly
SELECT *
FROM stream_media_started_hourly
WHERE date_trunc('hour', event_time_utc_latest) + INTERVAL 2 HOURS
      <= (SELECT max(event_time) FROM video_starts)
