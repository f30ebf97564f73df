-- uses: gathered_rows
SELECT table_name, column_name, length_limit,
       count(*) FILTER (length(record ->> column_name) > length_limit) AS too_long,
       max(length(record ->> column_name))::INT AS max_length
FROM (VALUES
    ('term', 'name', 100),
    ('account', 'name', 100), ('account', 'sis_id', 256),
    ('course', 'name', 256), ('course', 'sis_id', 256), ('course', 'workflow_state', 25),
    ('section', 'name', 200), ('section', 'sis_id', 256),
    ('enrollment', 'role_type', 25), ('enrollment', 'workflow_state', 25),
    ('media', 'media_id', 20), ('media', 'name', 200)
) AS rules(table_name, column_name, length_limit)
LEFT JOIN gathered_rows USING (table_name)
GROUP BY table_name, column_name, length_limit
