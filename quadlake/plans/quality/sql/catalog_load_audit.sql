-- uses: course_listing, enrollment_flatten, section_enrich, course_usage_daily
SELECT table_name, raw_records, no_id, no_students,
       raw_records - no_id - no_students - kept AS duplicates, kept
FROM (SELECT 'course' AS table_name, count(*) AS raw_records, count(*) - count(course_id) AS no_id,
             count(course_id) FILTER (total_students <= 0) AS no_students,
             (SELECT count(*) FROM course_listing) AS kept
      FROM course_records
      UNION ALL
      SELECT 'enrollment', count(*), count(*) - count(enrollment_id), 0,
             (SELECT count(*) FROM enrollment_flatten)
      FROM enrollment_records
      UNION ALL
      SELECT 'section', count(*), count(*) - count(section_id), 0,
             (SELECT count(*) FROM section_enrich)
      FROM enrollment_records
      UNION ALL
      SELECT 'usage', count(*), count(*) - count(course_id), 0,
             (SELECT count(*) FROM course_usage_daily)
      FROM usage_records)
