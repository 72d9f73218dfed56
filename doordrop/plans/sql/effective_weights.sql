WITH marked AS (
    SELECT
        upload_id,
        name AS component,
        number AS weight,
        name IN present
            OR name IN ('Weighted Penetration Score', 'Customer Profile Match Score')
            OR (name = 'Vehicle Density Score' AND coalesce(category, '') = 'Automotive') AS kept
    FROM spec_numbers JOIN upload_jobs USING (upload_id)
    WHERE section = 'weights' AND job_mode = 'score'
)
SELECT
    *,
    CASE
        WHEN NOT kept THEN NULL
        WHEN sum(greatest(weight, 0)) OVER peers > 1e-9
            THEN greatest(weight, 0) / sum(greatest(weight, 0)) OVER peers
        ELSE 1 / count(*) OVER peers
    END AS effective_weight
FROM marked
WINDOW peers AS (PARTITION BY upload_id, kept)
