-- uses: media_course_links, media_created, video_starts
SELECT course_id, count(*) AS media, count(*) FILTER (embedded) AS embedded_media,
       coalesce(sum(duration), 0)::BIGINT AS total_seconds, max(created_at) AS newest_created_at,
       count(*) FILTER (plays = 0) AS unplayed_media,
       first(media_id ORDER BY plays DESC, media_id) FILTER (plays > 0) AS top_media_id
FROM (SELECT course_id, media_id, bool_or(in_context) AS embedded,
             (SELECT count(*) FROM video_starts s
              WHERE in_period AND s.course_id = l.course_id AND object_id = l.media_id) AS plays
      FROM media_course_links l
      GROUP BY course_id, media_id)
JOIN media_created USING (media_id)
GROUP BY course_id
