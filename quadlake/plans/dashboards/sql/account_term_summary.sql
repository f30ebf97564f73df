-- uses: course_totals, referenced_accounts
SELECT account_id, term_id,
       (SELECT name FROM referenced_accounts a WHERE a.account_id = c.account_id) AS account_name,
       (SELECT name FROM term_objects t WHERE t.term_id = c.term_id) AS term_name,
       count(*) AS courses,
       count(*) FILTER (workflow_state = 'available') AS available_courses,
       available_courses / courses AS available_share,
       (SELECT count(DISTINCT user_id) FROM active_students JOIN course_listing l USING (course_id)
        WHERE l.account_id = c.account_id AND l.term_id = c.term_id) AS students,
       sum(views)::BIGINT AS views, sum(participations)::BIGINT AS participations
FROM course_totals c
WHERE account_id IS NOT NULL AND term_id IS NOT NULL
GROUP BY account_id, term_id
