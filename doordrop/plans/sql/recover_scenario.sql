WITH per_geocode AS (
    SELECT upload_id, preset, driver, abs(min(tried.composite_score) - min(known.composite_score)) AS gap
    FROM preset_driver_scores AS tried JOIN score_routes AS known USING (upload_id, row_no)
    GROUP BY upload_id, preset, driver, geocode
),
candidates AS (
    SELECT upload_id, preset, driver,
        if(round(max(gap), 9) <= 1e-9, 0, round(max(gap), 9)) AS max_diff,
        count(*) AS shared_count
    FROM per_geocode
    GROUP BY ALL
)
SELECT
    candidates.*,
    CASE WHEN max_diff = 0 THEN 'exact' WHEN max_diff <= 1e-6 THEN 'close' ELSE 'no_match' END AS verdict
FROM candidates
JOIN (SELECT upload_id, category FROM upload_jobs WHERE 'Geocode' IN present) USING (upload_id)
JOIN (SELECT category, preset, min(preset_no) AS preset_no FROM preset_weights GROUP BY ALL) USING (category, preset)
JOIN route_headers ON heading = driver
QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY max_diff, preset_no, preset, place) = 1
