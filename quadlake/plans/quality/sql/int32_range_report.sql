-- uses: gathered_rows
SELECT table_name, column_name,
       count(record ->> column_name) - count(try_cast(record ->> column_name AS INT))
           AS out_of_range,
       min((record ->> column_name)::BIGINT) AS min_value,
       max((record ->> column_name)::BIGINT) AS max_value
FROM (VALUES
    ('course', 'course_id'), ('course', 'account_id'), ('course', 'term_id'),
    ('enrollment', 'enrollment_id'), ('enrollment', 'course_id'), ('enrollment', 'section_id'),
    ('usage', 'course_id'), ('link', 'course_id'), ('hourly', 'course_id')
) AS rules(table_name, column_name)
LEFT JOIN gathered_rows USING (table_name)
GROUP BY table_name, column_name
