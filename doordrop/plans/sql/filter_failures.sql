SELECT upload_id, row_no, filter_name, value, count(*) OVER (PARTITION BY upload_id, row_no) AS failures
FROM active_filters JOIN predictor_values USING (upload_id, heading)
WHERE value IS NULL OR if(filter_name LIKE 'min%', value < limit_value, value > limit_value)
