-- uses: attempts
SELECT source,
       CASE WHEN id_text SIMILAR TO '[0-9]{1,18}' THEN id_text::BIGINT END AS course_id,
       count(*) AS attempts,
       count(*) FILTER (NOT usable) AS failures,
       max(requested_at) AS last_requested_at
FROM (SELECT *,
             CASE WHEN source = 'audit' THEN string_split(split_part(url, '?', 1), '/')[-1]
                  WHEN contains(url, 'courses/')
                  THEN split_part(substr(url, strpos(url, 'courses/') + 8), '/', 1) END AS id_text
      FROM attempts
      WHERE source IN ('activity', 'audit'))
GROUP BY ALL
