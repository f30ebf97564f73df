-- uses: source_status_check
SELECT row_number() OVER (ORDER BY finished_epoch, report_id) AS job_run_id, report_id,
       upper(job_name) AS job_name,
       make_timestamp(floor(started_epoch)::BIGINT * 1000000) AS started_at,
       make_timestamp(floor(finished_epoch)::BIGINT * 1000000) AS finished_at,
       greatest(floor(finished_epoch - started_epoch), 0)::BIGINT AS duration_seconds,
       printf('%02d:%02d:%02d', duration_seconds // 3600, duration_seconds % 3600 // 60,
              duration_seconds % 60) AS duration_text,
       (SELECT count(*) FROM source_status_check s
        WHERE s.report_id = r.report_id AND verdict IN ('ok', 'defaulted')) AS sources
FROM job_reports r
WHERE upper(job_name) IN ('CATALOG', 'MEDIA', 'TOOLS') AND finished_epoch IS NOT NULL
