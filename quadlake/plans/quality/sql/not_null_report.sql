-- uses: gathered_rows
SELECT table_name, column_name, count(record) AS row_count,
       count(record) - count(record ->> column_name) AS null_count,
       null_count = row_count AS all_null
FROM (SELECT table_name, unnest(column_names) AS column_name
      FROM (VALUES
          ('term', ['name', 'sis_id', 'start_at', 'end_at']),
          ('account', ['name']),
          ('course', ['name', 'account_id', 'term_id', 'workflow_state']),
          ('section', ['name']),
          ('enrollment', ['user_id', 'course_id', 'section_id', 'role_type', 'workflow_state']),
          ('usage', ['usage_date', 'views', 'participations']),
          ('media', ['name', 'duration'])) AS rules(table_name, column_names))
LEFT JOIN gathered_rows USING (table_name)
GROUP BY table_name, column_name
