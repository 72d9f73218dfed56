SELECT *, route_rank <= ceil(count(*) OVER (PARTITION BY scenario_id) / 4) AS in_top_quarter
FROM score_scenarios
