SELECT
    file.upload_id, row_no, parent_id, route.geocode, route_rank, composite_score, status,
    totals.* EXCLUDE (upload_id, geocode),
    round_even(response_rate * 100 * 100, 0) / 100 AS response_pct
FROM screen_roi_uploads AS file
JOIN score_routes AS route ON route.upload_id = file.parent_id
LEFT JOIN campaign_summary AS totals ON totals.upload_id = file.upload_id AND totals.geocode = route.geocode
WHERE accepted
