SELECT
    scenario_id,
    count(weight) AS weight_count,
    coalesce(sum(weight), 0) AS weight_sum,
    CASE
        WHEN weight_count = 0 THEN 'WEIGHTS_REQUIRED'
        WHEN abs(weight_sum - 1) > 0.010000001 THEN 'WEIGHTS_SUM'
        ELSE 'OK'
    END AS outcome
FROM scenarios LEFT JOIN scenario_weights USING (scenario_id)
GROUP BY scenario_id
