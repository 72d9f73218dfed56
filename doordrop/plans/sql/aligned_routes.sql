-- Per pair and geocode in both runs, the worst-ranked row of either side.
WITH last_rows AS (
    SELECT * FROM score_routes QUALIFY route_rank = max(route_rank) OVER (PARTITION BY upload_id, geocode)
)
SELECT pair_id, original_id, current_id, before, after
FROM run_pairs
JOIN last_rows AS before ON before.upload_id = original_id
JOIN last_rows AS after ON after.upload_id = current_id AND after.geocode IS NOT DISTINCT FROM before.geocode
