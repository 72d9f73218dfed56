SELECT
    upload_id,
    route_rank,
    geocode,
    pieces,
    sum(pieces) OVER (PARTITION BY upload_id ORDER BY route_rank) AS running_pieces,
    running_pieces / nullif(sum(pieces) OVER (PARTITION BY upload_id), 0) AS running_share
FROM score_routes
JOIN (SELECT upload_id, row_no, if(selected > 0, selected, 0) AS pieces FROM clean_routes) USING (upload_id, row_no)
WHERE status = 'Included'
