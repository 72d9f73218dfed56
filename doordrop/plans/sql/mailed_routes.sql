-- One row per campaign file and mailed geocode, at the parent's best rank for it.
SELECT * FROM measure_roi
WHERE times_mailed IS NOT NULL
QUALIFY route_rank = min(route_rank) OVER (PARTITION BY upload_id, geocode)
