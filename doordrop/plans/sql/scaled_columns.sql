-- The headings that each accepted run scales.
WITH presets AS (SELECT category, preset, list(component) AS listed FROM preset_weights GROUP BY ALL),
runs AS (
    SELECT run.*, coalesce(own.listed, fallback.listed, []) AS listed
    FROM accepted_runs AS run
    LEFT JOIN presets AS own USING (category, preset)
    LEFT JOIN presets AS fallback ON fallback.category = run.category AND fallback.preset = 'Manual'
)
SELECT upload_id, heading
FROM (SELECT upload_id, unnest(list_intersect(listed, present)) AS heading FROM runs)
JOIN route_headers USING (heading)
WHERE is_predictor
UNION SELECT upload_id, 'Distance' FROM runs
UNION SELECT upload_id, 'Vehicle Density Score' FROM runs WHERE category = 'Automotive'
UNION SELECT upload_id, 'Weighted Penetration Score' FROM runs
    WHERE list_has_all(present, ['$ Total Spend', 'Total Visits', 'Selected'])
