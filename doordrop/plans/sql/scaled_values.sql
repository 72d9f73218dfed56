SELECT
    upload_id,
    row_no,
    heading,
    value,
    CASE WHEN value < scale_low THEN scale_low WHEN value > scale_high THEN scale_high ELSE value END AS clipped,
    coalesce(if(scale_high - scale_low > 1e-9, (clipped - scale_low) / (scale_high - scale_low), 0), 0) AS norm
FROM route_values JOIN value_fences USING (upload_id, heading)
