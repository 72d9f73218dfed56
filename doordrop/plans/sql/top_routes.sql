SELECT upload_id, metric,
    row_number() OVER (PARTITION BY upload_id, metric ORDER BY amount DESC, coalesce(geocode, ''), row_no)::INT
        AS place,
    row_no, coalesce(geocode, '') AS label, amount
FROM metric_amounts JOIN upload_jobs USING (upload_id)
WHERE job_mode = 'score' AND 'Geocode' IN present
QUALIFY place <= 10
