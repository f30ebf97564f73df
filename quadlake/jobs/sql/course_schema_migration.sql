SELECT course_id, sis_id, name, account_id, term_id, created_at, published_at, workflow_state,
       'stored' AS origin
FROM stored_courses
UNION ALL
SELECT course_id, sis_id::VARCHAR, name, account_id, NULL,
       CASE WHEN created_at SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ'
            THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END,
       NULL, workflow_state, 'legacy'
FROM legacy_courses ANTI JOIN stored_courses USING (course_id)
QUALIFY row_number() OVER (PARTITION BY course_id ORDER BY warehouse_id DESC) = 1
