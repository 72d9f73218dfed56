WITH RECURSIVE links AS (
    SELECT upload_a AS here, upload_b AS there FROM territory_overlap
    UNION ALL SELECT upload_b, upload_a FROM territory_overlap
),
reach(upload_id, here) AS (
    SELECT DISTINCT upload_id, upload_id FROM route_rows
    UNION SELECT upload_id, there FROM reach JOIN links USING (here)
),
grouped AS (SELECT upload_id, min(here) AS group_id FROM reach GROUP BY ALL)
SELECT upload_id, group_id, group_size, geocode_count
FROM grouped JOIN (
    SELECT group_id, count(DISTINCT upload_id) AS group_size, count(DISTINCT geocode) AS geocode_count
    FROM grouped JOIN clean_routes USING (upload_id)
    GROUP BY ALL
) USING (group_id)
