SELECT
    upload_id,
    coalesce(
        job.job_status = 'QUEUED'
        OR (job.job_status = 'RUNNING' AND locked_until < TIMESTAMP '2027-01-01' AND attempts < max_attempts),
        false
    ) AS processed,
    if(processed, outcome.job_status, job.job_status) AS job_status,
    attempts + processed::BIGINT AS attempts,
    if(processed, error_code, NULL) AS error_code,
    if(processed, total_rows, NULL) AS total_rows
FROM uploads AS job JOIN job_outcomes AS outcome USING (upload_id)
