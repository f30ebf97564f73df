-- The exact counts that approx_weekly_viewers estimates.
-- uses: video_starts
SELECT *, (SELECT count(DISTINCT viewer) FROM video_starts s
           WHERE s.course_id = w.course_id AND s.event_date < w.week_start + 7) AS viewers_to_date
FROM (SELECT course_id, date_trunc('week', event_time)::DATE AS week_start, count(*) AS starts,
             count(DISTINCT viewer) AS viewers
      FROM video_starts
      GROUP BY ALL) w
