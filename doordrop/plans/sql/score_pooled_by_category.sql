WITH pooled AS (SELECT category, route_values.* FROM route_values JOIN accepted_runs USING (upload_id)),
ranges AS (
    SELECT
        category,
        heading,
        quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.75) AS q3,
        greatest(min(value), if(q3 - q1 > 1e-9, q1 - 1.5 * (q3 - q1), NULL)) AS low,
        least(max(value), if(q3 - q1 > 1e-9, q3 + 1.5 * (q3 - q1), NULL)) AS high
    FROM pooled
    GROUP BY category, heading
),
norms AS (
    SELECT upload_id, row_no, heading AS component,
        if(value IS NULL OR high - low <= 1e-9, 0, (least(greatest(value, low), high) - low) / (high - low)) AS norm
    FROM pooled JOIN ranges USING (category, heading) JOIN scaled_columns USING (upload_id, heading)
),
scores AS (
    SELECT upload_id, row_no,
        sum(effective_weight * coalesce(if(component = 'Distance', 1 - norm, norm), term)) AS composite_score
    FROM score_contributions LEFT JOIN norms USING (upload_id, row_no, component)
    GROUP BY ALL
)
SELECT upload_id, row_no, category, composite_score, status,
    row_number() OVER (
        PARTITION BY category ORDER BY status DESC, round(composite_score, 9) DESC, upload_id, row_no
    ) AS pooled_rank
FROM scores JOIN mark_eligibility USING (upload_id, row_no) JOIN accepted_runs USING (upload_id)
