SELECT
    upload_id, dimension, place, label,
    coalesce(sum(earned) FILTER (isfinite(earned)), 0) AS amount,
    count(row_no) AS route_count
FROM (
    SELECT *, if('$ Total Spend' IN present, total_spend, try_cast(regexp_extract(
        revenue, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
    ) AS DOUBLE)) AS earned
    FROM bracket_routes LEFT JOIN clean_routes USING (upload_id, row_no)
    WHERE list_has_any(present, ['$ Total Spend', 'Revenue'])
)
GROUP BY ALL
