WITH sequences AS (
    SELECT upload_id, list(coalesce(geocode, '') ORDER BY route_rank) AS geocodes FROM score_routes GROUP BY ALL
),
compared AS (
    SELECT
        pair_id,
        (SELECT count(*) FROM compare_keys AS d WHERE d.pair_id = pair.pair_id AND presence != 'both') AS key_diffs,
        (SELECT coalesce(sum(mismatch_count), 0) FROM diff_runs AS d WHERE d.pair_id = pair.pair_id)::BIGINT
            AS cell_diffs,
        (SELECT coalesce(sum(diff_count), 0) FROM diff_summaries AS d WHERE d.pair_id = pair.pair_id)::BIGINT
            AS summary_diffs,
        (SELECT count(*) FROM diff_dashboards AS d WHERE d.pair_id = pair.pair_id) AS dashboard_diffs,
        a.geocodes IS NOT DISTINCT FROM b.geocodes AS same_order
    FROM comparable_pairs AS pair
    LEFT JOIN sequences AS a ON a.upload_id = original_id
    LEFT JOIN sequences AS b ON b.upload_id = current_id
)
SELECT
    pair_id,
    CASE
        WHEN key_diffs IS NULL THEN 'not_comparable'
        WHEN key_diffs + cell_diffs + summary_diffs + dashboard_diffs = 0 THEN 'parity'
        ELSE 'different'
    END AS verdict,
    compared.* EXCLUDE (pair_id)
FROM run_pairs LEFT JOIN compared USING (pair_id)
