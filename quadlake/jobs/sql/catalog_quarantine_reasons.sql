-- uses: written_courses, written_sections, enrollment_flatten, course_usage_daily
WITH checked AS (
    SELECT 'term' AS table_name, MAP {
        'name is null': name IS NULL,
        'name is longer than 100': length(name) > 100,
        'sis_id is null': sis_id IS NULL,
        'start_at is null': start_at IS NULL,
        'end_at is null': end_at IS NULL} AS rules
    FROM term_parse
    UNION ALL
    SELECT 'account', MAP {
        'name is null': name IS NULL,
        'name is longer than 100': length(name) > 100,
        'sis_id is longer than 256': length(sis_id) > 256}
    FROM referenced_accounts
    UNION ALL
    SELECT 'course', MAP {
        'sis_id is longer than 256': length(sis_id) > 256,
        'name is null': name IS NULL,
        'name is longer than 256': length(name) > 256,
        'account_id is null': account_id IS NULL,
        'account is missing':
            account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM written_accounts),
        'term_id is null': term_id IS NULL,
        'term is missing':
            term_id IS NOT NULL AND term_id NOT IN (SELECT term_id FROM written_terms),
        'workflow_state is null': workflow_state IS NULL,
        'workflow_state is longer than 25': length(workflow_state) > 25}
    FROM course_listing
    UNION ALL
    SELECT 'section', MAP {
        'name is null': name IS NULL,
        'name is longer than 200': length(name) > 200,
        'sis_id is longer than 256': length(sis_id) > 256}
    FROM section_enrich
    UNION ALL
    SELECT 'enrollment', MAP {
        'user_id is null': user_id IS NULL,
        'course_id is null': course_id IS NULL,
        'course is missing':
            course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM written_courses),
        'section_id is null': section_id IS NULL,
        'section is missing':
            section_id IS NOT NULL AND section_id NOT IN (SELECT section_id FROM written_sections),
        'role_type is null': role_type IS NULL,
        'role_type is longer than 25': length(role_type) > 25,
        'workflow_state is null': workflow_state IS NULL,
        'workflow_state is longer than 25': length(workflow_state) > 25}
    FROM enrollment_flatten
    UNION ALL
    SELECT 'usage', MAP {
        'course is missing': course_id NOT IN (SELECT course_id FROM written_courses),
        'usage_date is null': usage_date IS NULL,
        'views is null': views IS NULL,
        'participations is null': participations IS NULL}
    FROM course_usage_daily
    WHERE course_id IN (SELECT course_id FROM course_listing WHERE workflow_state = 'available')
), judged AS (
    SELECT table_name, [entry.key FOR entry IN map_entries(rules) IF entry.value] AS reasons
    FROM checked
)
SELECT table_name, reason, count(*) AS row_count, count(*) FILTER (len(reasons) = 1) AS sole_reason
FROM (SELECT *, unnest(reasons) AS reason FROM judged)
GROUP BY table_name, reason
