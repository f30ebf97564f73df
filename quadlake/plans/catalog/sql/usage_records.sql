-- Every element of the activity pages.
-- uses: counted_pages
SELECT CASE WHEN id_text SIMILAR TO '[0-9]{1,18}' THEN id_text::BIGINT END AS course_id,
       CASE WHEN (item ->> 'date') SIMILAR TO '\d{4}-\d\d-\d\d'
            THEN try_cast(item ->> 'date' AS DATE) END AS usage_date,
       (item ->> 'views')::BIGINT AS views,
       (item ->> 'participations')::BIGINT AS participations
FROM (SELECT CASE WHEN contains(url, 'courses/')
                  THEN split_part(substr(url, strpos(url, 'courses/') + 8), '/', 1) END AS id_text,
             unnest(body -> '$[*]') AS item
      FROM counted_pages
      WHERE source = 'activity')
