-- uses: course_listing
SELECT coalesce(o.course_id, n.course_id) AS course_id,
       CASE WHEN o.course_id IS NULL THEN 'added'
            WHEN n.course_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(',',
           CASE WHEN o.sis_id IS DISTINCT FROM n.sis_id THEN 'sis_id' END,
           CASE WHEN o.name IS DISTINCT FROM n.name THEN 'name' END,
           CASE WHEN o.account_id IS DISTINCT FROM n.account_id THEN 'account_id' END,
           CASE WHEN o.term_id IS DISTINCT FROM n.term_id THEN 'term_id' END,
           CASE WHEN o.created_at IS DISTINCT FROM n.created_at THEN 'created_at' END,
           CASE WHEN o.workflow_state IS DISTINCT FROM n.workflow_state THEN 'workflow_state' END
       ) END AS changed_columns,
       o.workflow_state AS old_state, n.workflow_state AS new_state
FROM stored_courses o FULL JOIN course_listing n ON o.course_id = n.course_id
WHERE changed_columns IS DISTINCT FROM ''
