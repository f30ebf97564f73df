-- uses: term_parse, referenced_accounts, published_backfill, section_enrich, enrollment_flatten
-- uses: course_usage_daily
WITH exported AS (
    SELECT 'term' AS table_name, to_json(r) AS record FROM term_parse r
    UNION ALL SELECT 'account', to_json(r) FROM referenced_accounts r
    UNION ALL SELECT 'section', to_json(r) FROM section_enrich r
    UNION ALL SELECT 'enrollment', to_json(r) FROM enrollment_flatten r
    UNION ALL SELECT 'usage', to_json(r) FROM course_usage_daily r
    UNION ALL
    SELECT 'course', to_json(r)
    FROM (SELECT c.*, published_at
          FROM course_listing c JOIN published_backfill USING (course_id)) r
), cells AS (
    SELECT table_name, unnest(json_keys(record)) AS column_name, unnest(record -> '$.*') AS cell
    FROM exported
)
SELECT table_name,
       (SELECT count(*) FROM exported e WHERE e.table_name = t.table_name) AS row_count,
       count(*) FILTER (json_type(cell) = 'NULL') AS null_cells,
       coalesce(sum(length(cell ->> '$')) FILTER (
           json_type(cell) = 'VARCHAR'
           AND column_name IN ('name', 'sis_id', 'role_type', 'workflow_state')
       ), 0)::BIGINT AS text_length
FROM unnest(['term', 'account', 'course', 'section', 'enrollment', 'usage']) AS t(table_name)
LEFT JOIN cells USING (table_name)
GROUP BY t.table_name
