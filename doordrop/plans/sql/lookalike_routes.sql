WITH shared AS (
    SELECT category, attribute AS heading, median(ideal) AS ideal
    FROM driver_profiles AS profiles JOIN accepted_runs USING (upload_id)
    WHERE profiles.driver = 'House Count' AND ideal IS NOT NULL
    GROUP BY ALL
)
SELECT
    upload_id,
    row_no,
    avg(if(value IS NULL, 0, least(1, greatest(0,
        1 - if(heading = 'Distance', value - ideal, ideal - value) / greatest(abs(ideal), 1e-9)
    )))) AS match_score,
    count(*)::INT AS attribute_count
FROM accepted_runs
JOIN validate_uploads USING (upload_id)
JOIN shared USING (category)
JOIN route_values USING (upload_id, heading)
WHERE available_drivers = [] AND (heading IN present OR heading = 'Vehicle Density Score')
GROUP BY ALL
