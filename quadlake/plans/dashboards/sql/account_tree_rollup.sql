-- uses: fetched_accounts, course_listing, active_students
WITH RECURSIVE subtree AS (
    SELECT account_id AS top, account_id FROM fetched_accounts
    UNION
    SELECT top, a.account_id FROM subtree s JOIN fetched_accounts a ON a.parent_id = s.account_id
)
SELECT top AS account_id,
       (SELECT count(*) - 1 FROM subtree above WHERE above.account_id = s.top) AS ancestors,
       count(DISTINCT s.account_id) AS subtree_accounts,
       count(DISTINCT course_id) FILTER (s.account_id = top) AS own_courses,
       count(DISTINCT course_id) AS subtree_courses,
       count(DISTINCT user_id) AS subtree_students
FROM subtree s
LEFT JOIN course_listing c ON c.account_id = s.account_id
LEFT JOIN active_students USING (course_id)
GROUP BY top
