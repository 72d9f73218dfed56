SELECT upload_id, heading AS driver, row_no, value AS driver_value, q3 AS threshold
FROM predictor_values JOIN value_fences USING (upload_id, heading)
WHERE is_driver AND value >= q3
