-- uses: source_status_check, job_run_records
SELECT source_name, finished_at::DATE AS run_date,
       count(DISTINCT job_run_id) OVER (PARTITION BY source_name, run_date) AS runs,
       job_run_id, job_name, data_updated_at,
       date_diff('second', date_trunc('second', data_updated_at), finished_at) AS age_seconds
FROM source_status_check JOIN job_run_records USING (report_id)
WHERE verdict IN ('ok', 'defaulted')
QUALIFY row_number() OVER (
    PARTITION BY source_name, run_date ORDER BY job_run_id DESC, position DESC) = 1
