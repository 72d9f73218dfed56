SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY place)::INT AS place, note, profile_mode, ideal
FROM (
    SELECT upload_id, 0 AS place, 'Profile Mode Used:' AS note, profile_mode
    FROM accepted_runs
    WHERE profile_mode != ''
    UNION ALL BY NAME
    SELECT upload_id, place, note, ideal
    FROM accepted_runs JOIN resolve_ideals USING (upload_id) JOIN profile_attributes USING (category, attribute)
)
