-- uses: course_records, enrollment_records, category_paths
SELECT *
FROM (SELECT 'course' AS table_name, course_id::VARCHAR AS key_value, count(*) AS records,
             count(DISTINCT (sis_id, name, account_id, term_id, created_at, workflow_state))
                 AS versions
      FROM course_records WHERE total_students > 0 GROUP BY course_id
      UNION ALL
      SELECT 'enrollment', enrollment_id::VARCHAR, count(*),
             count(DISTINCT (user_id, course_id, section_id, role_type, workflow_state))
      FROM enrollment_records GROUP BY enrollment_id
      UNION ALL
      SELECT 'media', media_id, count(*), count(DISTINCT (created_epoch, name, duration))
      FROM media_entries GROUP BY media_id
      UNION ALL
      SELECT 'link', media_id || '|' || course_id || '|' || in_context, count(*), 1
      FROM category_paths GROUP BY media_id, course_id, in_context)
WHERE records > 1 AND key_value IS NOT NULL
