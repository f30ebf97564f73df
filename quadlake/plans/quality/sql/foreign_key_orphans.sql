-- uses: term_parse, referenced_accounts, course_listing, section_enrich, enrollment_flatten
-- uses: course_usage_daily
WITH children AS (
    SELECT 'course' AS child, 'term' AS parent, term_id AS parent_id FROM course_listing
    UNION ALL SELECT 'course', 'account', account_id FROM course_listing
    UNION ALL SELECT 'enrollment', 'course', course_id FROM enrollment_flatten
    UNION ALL SELECT 'enrollment', 'section', section_id FROM enrollment_flatten
    UNION ALL SELECT 'usage', 'course', course_id FROM course_usage_daily
), parents AS (
    SELECT 'term' AS parent, term_id AS parent_id,
           name IS NULL OR sis_id IS NULL OR start_at IS NULL OR end_at IS NULL AS incomplete
    FROM term_parse
    UNION ALL SELECT 'account', account_id, name IS NULL FROM referenced_accounts
    UNION ALL SELECT 'section', section_id, name IS NULL FROM section_enrich
    UNION ALL
    SELECT 'course', course_id,
           name IS NULL OR account_id IS NULL OR term_id IS NULL OR workflow_state IS NULL
    FROM course_listing
)
SELECT child || '_' || parent AS relation, parent_id,
       CASE WHEN incomplete THEN 'incomplete' ELSE 'absent' END AS reason, count(*) AS orphan_rows
FROM children LEFT JOIN parents USING (parent, parent_id)
WHERE parent_id IS NOT NULL AND incomplete IS NOT FALSE
GROUP BY ALL
