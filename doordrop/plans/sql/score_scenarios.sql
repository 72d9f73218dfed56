WITH shares AS (
    SELECT scenario_id, upload_id, component, if(
        sum(greatest(weight, 0)) OVER scenario > 1e-9,
        greatest(weight, 0) / sum(greatest(weight, 0)) OVER scenario,
        1 / count(*) OVER scenario
    ) AS share
    FROM scenarios JOIN scenario_weights USING (scenario_id) JOIN accepted_runs USING (upload_id)
    WHERE component IN present
        OR component IN ('Weighted Penetration Score', 'Customer Profile Match Score')
        OR (component = 'Vehicle Density Score' AND category = 'Automotive')
    WINDOW scenario AS (PARTITION BY scenario_id)
)
SELECT
    scenario_id,
    row_no,
    upload_id,
    sum(share * coalesce(term, 0)) AS composite_score,
    row_number() OVER (
        PARTITION BY scenario_id ORDER BY status DESC, round(composite_score, 9) DESC, row_no
    ) AS route_rank
FROM shares
JOIN mark_eligibility USING (upload_id)
LEFT JOIN route_terms USING (upload_id, row_no, component)
GROUP BY scenario_id, row_no, upload_id, status
