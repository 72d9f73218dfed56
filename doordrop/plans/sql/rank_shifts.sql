SELECT
    pair_id,
    before.geocode,
    before.route_rank AS original_rank,
    after.route_rank AS current_rank,
    before.route_rank - after.route_rank AS rank_gain,
    before.composite_score AS original_score,
    after.composite_score AS current_score,
    before.status != after.status AS status_changed
FROM aligned_routes
WHERE before.geocode IS NOT NULL
