SELECT source, status,
       CASE WHEN status <> 200 THEN 'bad_status'
            WHEN json_valid(body) IS NOT TRUE THEN 'bad_json'
            WHEN regexp_replace(body, '\s', '', 'g') IN ('null', '[]', '{}') THEN 'empty'
            ELSE 'ok' END AS outcome,
       count(DISTINCT response_id) AS attempts,
       count(*) AS landed_rows,
       count(DISTINCT request_key) AS request_keys
FROM response_log
GROUP BY ALL
