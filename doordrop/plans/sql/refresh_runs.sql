SELECT upload_id, 'new' AS change, error_code, route_count
FROM screen_score_uploads
LEFT JOIN store_runs USING (upload_id)
