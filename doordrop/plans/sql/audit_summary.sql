SELECT
    upload_id,
    heading,
    geocodes IS NOT NULL AS has_outliers,
    lower_fence,
    upper_fence,
    coalesce(len(geocodes), 0) AS clipped_count,
    coalesce(array_to_string(geocodes[:10], ', '), '') AS preview
FROM scaled_columns
LEFT JOIN value_fences USING (upload_id, heading)
LEFT JOIN (
    SELECT upload_id, heading, list(geocode ORDER BY row_no) AS geocodes FROM audit_details GROUP BY ALL
) USING (upload_id, heading)
