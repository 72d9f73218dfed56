WITH ranges AS (
    SELECT upload_id,
        if(max(composite_score) - min(composite_score) <= 1e-9, 0.5, 0) AS margin,
        min(composite_score) - margin AS low,
        max(composite_score) + margin AS high
    FROM score_routes
    GROUP BY upload_id
),
bins AS (
    SELECT upload_id, place,
        low + (high - low) * (place - 1) / 20 AS lower_edge,
        low + (high - low) * place / 20 AS upper_edge,
        array_to_string(list_transform(
            [lower_edge, upper_edge],
            lambda edge: (round_even(round(edge * 1e9) / 1e7, 0)::BIGINT * 0.01)::VARCHAR
        ), '-') AS label
    FROM (SELECT *, unnest(range(1, 21))::INT AS place FROM ranges)
)
SELECT bins.*, count(row_no) AS route_count
FROM bins
LEFT JOIN score_routes AS route
    ON route.upload_id = bins.upload_id
    AND composite_score >= lower_edge - 1e-9
    AND composite_score < if(place = 20, 'inf'::DOUBLE, upper_edge - 1e-9)
GROUP BY ALL
