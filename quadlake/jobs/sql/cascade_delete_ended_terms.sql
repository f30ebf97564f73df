-- uses: term_parse, course_listing, enrollment_flatten, course_usage_daily
WITH ended_terms AS (
    SELECT term_id FROM term_parse WHERE end_at < '2020-04-30'
), ended_courses AS (
    SELECT course_id FROM course_listing JOIN ended_terms USING (term_id)
), judged AS (
    SELECT 'term' AS table_name, term_id AS parent, (term_id IN (FROM ended_terms)) IS TRUE AS gone
    FROM term_parse
    UNION ALL
    SELECT 'course', term_id, (term_id IN (FROM ended_terms)) IS TRUE FROM course_listing
    UNION ALL
    SELECT 'enrollment', course_id, (course_id IN (FROM ended_courses)) IS TRUE
    FROM enrollment_flatten
    UNION ALL
    SELECT 'usage', course_id, (course_id IN (FROM ended_courses)) IS TRUE FROM course_usage_daily
)
SELECT table_name, count(gone) AS rows_before, count(*) FILTER (gone) AS rows_deleted,
       count(*) FILTER (NOT gone) AS rows_after,
       count(DISTINCT parent) FILTER (NOT gone) AS parents_after
FROM unnest(['term', 'course', 'enrollment', 'usage']) AS t(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
