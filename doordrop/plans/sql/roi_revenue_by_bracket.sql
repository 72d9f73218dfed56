SELECT
    file.upload_id, dimension, place, label,
    coalesce(sum(if('$ Total Spend' IN present, total_spend, totals.revenue)), 0) AS amount,
    count(row_no) AS route_count,
    if('$ Total Spend' IN present, '$ Total Spend', 'Overall Revenue') AS revenue_source
FROM screen_roi_uploads AS file
JOIN (SELECT * FROM bracket_routes LEFT JOIN clean_routes USING (upload_id, row_no)) AS route
    ON route.upload_id = file.parent_id
LEFT JOIN campaign_summary AS totals ON totals.upload_id = file.upload_id AND totals.geocode = route.geocode
WHERE accepted
GROUP BY ALL
