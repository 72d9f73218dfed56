SELECT upload_id, name AS filter_name, number AS limit_value, heading
FROM spec_numbers
JOIN upload_jobs USING (upload_id)
JOIN (VALUES
    ('min_income', '$ Income'), ('max_income', '$ Income'),
    ('max_distance', 'Distance'), ('min_owner', 'Owner Occupied')
) AS filters(name, heading) USING (name)
WHERE section = 'failFilters' AND job_mode = 'score'
