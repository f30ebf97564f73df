SELECT term_id, name,
       CASE WHEN sis_term_id SIMILAR TO ' *[+-]?[0-9]{1,18} *' THEN sis_term_id::BIGINT END
           AS sis_id,
       CASE WHEN start_at SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ'
            THEN try_strptime(start_at, '%Y-%m-%dT%H:%M:%SZ') END AS start_at,
       CASE WHEN end_at SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ'
            THEN try_strptime(end_at, '%Y-%m-%dT%H:%M:%SZ') END AS end_at
FROM term_objects
