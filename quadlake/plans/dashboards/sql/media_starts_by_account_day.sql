-- uses: media_started_hourly, course_listing
SELECT *, (sum(starts) OVER (PARTITION BY account_id ORDER BY event_date
                             RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS starts_7_days
FROM (SELECT account_id, event_hour_utc[:10]::DATE AS event_date,
             sum(event_count)::BIGINT AS starts, count(DISTINCT course_id) AS courses
      FROM media_started_hourly LEFT JOIN course_listing USING (course_id)
      GROUP BY ALL)
