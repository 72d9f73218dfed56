WITH judged AS (
    SELECT
        upload_id,
        missing_columns,
        weight_sum,
        CASE
            WHEN NOT spec_ok THEN 'WORKER_ERROR'
            WHEN error_code IS NOT NULL THEN error_code
            WHEN NOT ok THEN 'MISSING_COLUMNS'
            WHEN weight_count = 0 THEN 'WEIGHTS_REQUIRED'
            WHEN abs(weight_sum - 1) > 0.010000001 THEN 'WEIGHTS_SUM'
            WHEN upload_id NOT IN (SELECT upload_id FROM effective_weights WHERE kept)
                THEN 'NO_SCORABLE_WEIGHTS'
        END AS code
    FROM validate_uploads JOIN parse_job_specs USING (upload_id)
)
SELECT
    upload_id,
    code IS NULL AS accepted,
    code AS error_code,
    if(code = 'MISSING_COLUMNS', missing_columns, NULL) AS missing_columns,
    if(code = 'WEIGHTS_SUM', weight_sum, NULL) AS weight_sum
FROM judged
