SELECT upload_id, metric,
    row_number() OVER (PARTITION BY upload_id, metric ORDER BY round(amount, 4) DESC, label)::INT AS place,
    label, amount
FROM (
    SELECT upload_id, metric, zip_code AS label, sum(amount) AS amount
    FROM metric_amounts
    WHERE zip_code IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
