-- uses: course_totals
SELECT account_id, term_id,
       (row_number() OVER (PARTITION BY account_id, term_id ORDER BY views DESC, course_id))::INT
           AS place,
       course_id, name, views, participations
FROM course_totals
WHERE workflow_state = 'available' AND account_id IS NOT NULL AND term_id IS NOT NULL
QUALIFY place <= 5
