SELECT upload_id, parent_id, error_code IS NULL AS accepted, error_code
FROM (
    SELECT
        job.upload_id,
        job.parent_id,
        CASE
            WHEN job.parent_id IS NULL THEN 'ROI_NO_PARENT'
            WHEN job.spec IS NULL THEN 'WORKER_ERROR'
            WHEN parent.upload_id IS NULL THEN 'RANKED_NOT_FOUND'
            WHEN job.file_error IS NOT NULL THEN job.file_error
            WHEN 'Geocode' NOT IN parent.present OR NOT list_has_all(
                job.present, ['Campaigns', 'Mailing Qty', 'RO''s', 'Responded', 'Revenue', 'Expense']
            ) THEN 'ROI_MERGE_FAILED'
        END AS error_code
    FROM upload_jobs AS job
    LEFT JOIN accepted_runs AS parent ON parent.upload_id = job.parent_id
    WHERE job.job_mode = 'roi'
)
