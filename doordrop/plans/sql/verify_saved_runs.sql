SELECT
    upload_id,
    if(accepted, 'whole', 'missing') AS condition,
    route_count,
    coalesce(route_count, 0) AS found_count,
    if(accepted, false, NULL) AS is_altered
FROM screen_score_uploads
LEFT JOIN store_runs USING (upload_id)
