SELECT
    upload_id,
    row_no,
    count(*) AS scenario_count,
    min(route_rank) AS best_rank,
    max(route_rank) AS worst_rank,
    avg(composite_score) AS mean_score,
    count(*) FILTER (in_top_quarter) AS top_quarter_count
FROM scenario_ranks
GROUP BY ALL
