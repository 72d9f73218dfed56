SELECT
    upload_id,
    heading,
    count(value) AS value_count,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.75) AS q3,
    if(q3 - q1 > 1e-9, q1 - 1.5 * (q3 - q1), NULL) AS lower_fence,
    if(q3 - q1 > 1e-9, q3 + 1.5 * (q3 - q1), NULL) AS upper_fence,
    greatest(min(value), lower_fence) AS scale_low,
    least(max(value), upper_fence) AS scale_high
FROM route_values
GROUP BY upload_id, heading
