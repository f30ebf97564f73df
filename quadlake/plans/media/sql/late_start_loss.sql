-- uses: video_starts, loaded_starts
SELECT event_date, count(*) AS starts,
       count(*) FILTER (fate = 'loaded') AS loaded,
       count(*) FILTER (fate = 'pending') AS pending,
       count(*) FILTER (fate = 'lost') AS lost,
       count(DISTINCT course_id) FILTER (fate = 'lost') AS lost_courses
FROM (SELECT *,
             CASE WHEN [event_time, stored_at]
                       IN (SELECT [event_time, stored_at] FROM loaded_starts) THEN 'loaded'
                  WHEN event_time > (SELECT coalesce(max(event_time), '2020-03-01')
                                     FROM loaded_starts) THEN 'pending'
                  ELSE 'lost' END AS fate
      FROM video_starts
      WHERE in_period)
GROUP BY event_date
