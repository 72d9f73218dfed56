SELECT upload_id, heading, row_no, geocode, value AS original_value,
    if(value < lower_fence, lower_fence, upper_fence) AS clipped_value
FROM scaled_columns
JOIN value_fences USING (upload_id, heading)
JOIN route_values USING (upload_id, heading)
JOIN clean_routes USING (upload_id, row_no)
WHERE lower_fence - value > 1e-9 OR value - upper_fence > 1e-9
