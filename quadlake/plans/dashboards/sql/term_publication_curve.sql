-- uses: course_listing, published_backfill, term_parse
SELECT term_id, published_date, (published_date - start_at::DATE)::INT AS days_from_start,
       published,
       (sum(published) OVER (PARTITION BY term_id ORDER BY published_date))::BIGINT
           AS published_total,
       published_total / (SELECT count(*) FROM course_listing c WHERE c.term_id = d.term_id)
           AS published_share
FROM (SELECT term_id, published_at::DATE AS published_date, count(*) AS published
      FROM course_listing JOIN published_backfill USING (course_id)
      WHERE term_id IS NOT NULL AND published_at IS NOT NULL
      GROUP BY ALL) d
LEFT JOIN term_parse USING (term_id)
