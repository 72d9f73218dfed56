SELECT
    upload_id,
    filter_name,
    limit_value,
    count(row_no) AS failed_count,
    count(row_no) FILTER (value IS NULL) AS null_count,
    count(row_no) FILTER (failures = 1) AS sole_count,
    coalesce(sum(selected) FILTER (failures = 1), 0) AS sole_selected
FROM active_filters
LEFT JOIN filter_failures USING (upload_id, filter_name)
LEFT JOIN clean_routes USING (upload_id, row_no)
GROUP BY ALL
