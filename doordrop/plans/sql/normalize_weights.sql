SELECT scenario_id, component, coalesce(target_sum, 1) * if(
    sum(greatest(weight, 0)) OVER scenario > 1e-9,
    greatest(weight, 0) / sum(greatest(weight, 0)) OVER scenario,
    1 / count(*) OVER scenario
) AS new_weight
FROM scenarios JOIN scenario_weights USING (scenario_id)
WINDOW scenario AS (PARTITION BY scenario_id)
