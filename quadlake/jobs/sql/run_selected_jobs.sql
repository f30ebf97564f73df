-- uses: written_enrollments, written_usage, media_extract_job, tool_placement_refresh
-- uses: warehouse_data_date
SELECT job_run_id::BIGINT AS job_run_id, source_name, job_name,
       coalesce((SELECT data_updated_at FROM warehouse_data_date WHERE source_name = 'WAREHOUSE'),
                '2020-04-30 06:00:00') AS data_updated_at,
       job_rows::BIGINT AS job_rows
FROM (SELECT 1 AS job_run_id, 'CATALOG' AS job_name,
             unnest(['LMS_API', 'WAREHOUSE']) AS source_name,
             (SELECT count(*) FROM written_terms) + (SELECT count(*) FROM written_accounts)
             + (SELECT count(*) FROM written_courses) + (SELECT count(*) FROM written_sections)
             + (SELECT count(*) FROM written_enrollments) + (SELECT count(*) FROM written_usage)
                 AS job_rows
      UNION ALL
      SELECT 2, 'MEDIA', unnest(['EVENT_STORE', 'MEDIA_API']),
             (SELECT coalesce(sum(hourly_rows + links), 0) FROM media_extract_job)
             + (SELECT count(DISTINCT media_id) FROM first_load_entries)
      UNION ALL
      SELECT 3, 'TOOLS', 'LMS_TOOLS',
             (SELECT coalesce(sum(1 + meetings), 0) FROM tool_placement_refresh))
