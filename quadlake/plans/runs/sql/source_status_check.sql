WITH listed AS (
    SELECT report_id, generate_subscripts(sources, 1)::INT AS position,
           unnest(sources, recursive := true),
           make_timestamp(floor(coalesce(finished_epoch, started_epoch))::BIGINT * 1000000) AS ended
    FROM job_reports
), parsed AS (
    SELECT *,
           try_strptime(
               regexp_extract(
                   updated_at,
                   '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$', 1),
               ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) AS stated
    FROM listed
)
SELECT report_id, position, name AS source_name,
       CASE WHEN (name IN ('LMS_API', 'LMS_TOOLS', 'MEDIA_API', 'EVENT_STORE', 'WAREHOUSE'))
                 IS NOT TRUE THEN 'bad_name'
            WHEN updated_at IS NULL THEN 'defaulted'
            WHEN stated IS NULL THEN 'bad_time'
            WHEN NOT regexp_matches(updated_at, '(Z|\+00:00)$') THEN 'not_utc'
            ELSE 'ok' END AS verdict,
       CASE verdict WHEN 'ok' THEN stated WHEN 'defaulted' THEN ended END AS data_updated_at
FROM parsed
