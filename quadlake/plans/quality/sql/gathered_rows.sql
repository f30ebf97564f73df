-- Every gathered row as JSON, under the name of its table.
-- uses: term_parse, referenced_accounts, course_listing, section_enrich, enrollment_flatten
-- uses: course_usage_daily, media_created, media_course_links, media_started_hourly
SELECT 'term' AS table_name, to_json(r) AS record FROM term_parse r
UNION ALL SELECT 'account', to_json(r) FROM referenced_accounts r
UNION ALL SELECT 'course', to_json(r) FROM course_listing r
UNION ALL SELECT 'section', to_json(r) FROM section_enrich r
UNION ALL SELECT 'enrollment', to_json(r) FROM enrollment_flatten r
UNION ALL SELECT 'usage', to_json(r) FROM course_usage_daily r
UNION ALL SELECT 'media', to_json(r) FROM media_created r
UNION ALL SELECT 'link', to_json(r) FROM media_course_links r
UNION ALL SELECT 'hourly', to_json(r) FROM media_started_hourly r
