-- What running each upload as a job gives.
WITH verdicts AS (
    SELECT upload_id, 'score' AS job_mode, accepted, error_code FROM screen_score_uploads
    UNION ALL SELECT upload_id, 'roi', accepted, error_code FROM screen_roi_uploads
),
results AS (
    SELECT upload_id, composite_score, NULL AS revenue FROM score_routes
    UNION ALL SELECT upload_id, composite_score, revenue FROM measure_roi
)
SELECT
    upload_id,
    job_mode,
    if(accepted, 'COMPLETED', 'FAILED') AS job_status,
    error_code,
    if(accepted, count(composite_score), NULL) AS total_rows,
    if(accepted, coalesce(sum(composite_score), 0), NULL) AS score_sum,
    if(accepted AND job_mode = 'roi', coalesce(sum(revenue), 0), NULL) AS roi_revenue
FROM verdicts LEFT JOIN results USING (upload_id)
GROUP BY upload_id, job_mode, accepted, error_code
