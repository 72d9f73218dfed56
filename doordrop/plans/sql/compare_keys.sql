WITH listed AS (SELECT DISTINCT upload_id, coalesce(geocode, '') AS geocode FROM clean_routes),
before AS (SELECT pair_id, geocode, true AS found FROM run_pairs JOIN listed ON upload_id = original_id),
after AS (SELECT pair_id, geocode, true AS found FROM run_pairs JOIN listed ON upload_id = current_id)
SELECT pair_id, geocode,
    CASE WHEN before.found AND after.found THEN 'both' WHEN before.found THEN 'original_only' ELSE 'current_only' END
        AS presence
FROM before FULL JOIN after USING (pair_id, geocode)
