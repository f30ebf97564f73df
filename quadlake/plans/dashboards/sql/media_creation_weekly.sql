-- uses: media_course_links, media_created, course_listing
SELECT *, (sum(media) OVER (PARTITION BY account_id ORDER BY week_start))::BIGINT AS media_to_date
FROM (SELECT account_id, date_trunc('week', created_at)::DATE AS week_start, count(*) AS media,
             coalesce(sum(duration), 0)::BIGINT AS total_seconds
      FROM (SELECT DISTINCT account_id, media_id
            FROM media_course_links JOIN course_listing USING (course_id)
            WHERE account_id IS NOT NULL)
      JOIN media_created USING (media_id)
      GROUP BY ALL)
