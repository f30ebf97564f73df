-- uses: video_starts, first_load_entries, category_paths
WITH watched AS (
    SELECT course_id, count(DISTINCT event_hour_utc) AS hourly_rows, count(*) AS starts,
           max(event_time) AS last_start_at
    FROM video_starts
    WHERE in_period AND stored_at <= '2020-04-30 06:00:00'
    GROUP BY course_id
), linked AS (
    SELECT course_id, sum(links) AS links, count(*) AS media, sum(duration) AS media_seconds
    FROM (SELECT course_id, media_id, count(DISTINCT in_context) AS links
          FROM category_paths SEMI JOIN first_load_entries USING (delivery_id)
          WHERE course_id IS NOT NULL
          GROUP BY ALL)
    JOIN (SELECT media_id, first(duration ORDER BY delivery_id) AS duration
          FROM first_load_entries GROUP BY media_id) USING (media_id)
    GROUP BY course_id
)
SELECT course_id, coalesce(hourly_rows, 0) AS hourly_rows, coalesce(starts, 0) AS starts,
       last_start_at, coalesce(links, 0)::BIGINT AS links, coalesce(media, 0) AS media,
       coalesce(media_seconds, 0)::BIGINT AS media_seconds
FROM watched FULL JOIN linked USING (course_id)
