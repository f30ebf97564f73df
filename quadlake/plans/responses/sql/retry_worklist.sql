-- uses: attempts
SELECT source, request_key, page, tries AS attempts, last_status,
       CASE WHEN source = 'activity' AND last_status NOT IN (200, 500) THEN 'refused'
            WHEN tries >= allowed THEN 'exhausted'
            ELSE 'retry' END AS decision,
       CASE WHEN decision = 'retry' THEN allowed - tries ELSE 0 END AS attempts_left
FROM (SELECT source, request_key, page, count(*) AS tries,
             arg_max(status, response_id) AS last_status,
             CASE WHEN source IN ('activity', 'audit') THEN 4 ELSE 3 END AS allowed
      FROM attempts
      GROUP BY source, request_key, page
      HAVING NOT bool_or(usable))
