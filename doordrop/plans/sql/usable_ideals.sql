SELECT upload_id, attribute AS heading, ideal
FROM resolve_ideals JOIN upload_jobs USING (upload_id)
WHERE attribute IN present OR attribute = 'Vehicle Density Score'
