WITH weights AS (SELECT * FROM effective_weights SEMI JOIN accepted_runs USING (upload_id)),
with_term AS (
    SELECT upload_id, heading AS component FROM scaled_columns
    UNION SELECT upload_id, 'Customer Profile Match Score' FROM usable_ideals
)
SELECT upload_id, 'WEIGHT_DROPPED' AS warning, component AS subject FROM weights WHERE NOT kept
UNION ALL
SELECT upload_id, 'IDLE_WEIGHT', component
FROM weights ANTI JOIN with_term USING (upload_id, component)
WHERE effective_weight > 0
UNION ALL
SELECT upload_id, 'NO_PENETRATION_INPUT',
    unnest(list_filter(['$ Total Spend', 'Total Visits', 'Selected'], lambda header: header NOT IN present))
FROM accepted_runs
UNION ALL
SELECT upload_id, 'UNKNOWN_PRESET', coalesce(preset, '')
FROM accepted_runs ANTI JOIN preset_weights USING (category, preset)
UNION ALL
SELECT upload_id, 'DRIVER_UNAVAILABLE', coalesce(driver, '')
FROM accepted_runs JOIN validate_uploads USING (upload_id)
WHERE profile_mode = 'Dynamic (from file)' AND coalesce(driver, '') NOT IN available_drivers
