-- uses: course_totals, term_parse
SELECT course_id, account_id, last_view_date,
       (DATE '2020-04-30' - last_view_date)::INT AS silent_days, students,
       course_id::VARCHAR IN (SELECT request_key FROM counted_pages WHERE source = 'activity')
           AS activity_fetched
FROM course_totals
JOIN term_parse USING (term_id)
LEFT JOIN (SELECT course_id, max(usage_date) AS last_view_date FROM course_usage_daily
           WHERE views > 0 AND usage_date < '2020-04-30' GROUP BY course_id) USING (course_id)
WHERE workflow_state = 'available' AND start_at <= '2020-04-30' AND end_at > '2020-04-30'
  AND (last_view_date IS NULL OR last_view_date < '2020-04-16')
