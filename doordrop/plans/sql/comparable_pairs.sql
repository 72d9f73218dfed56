WITH keyed AS (SELECT upload_id FROM accepted_runs WHERE 'Geocode' IN present)
SELECT * FROM run_pairs WHERE original_id IN (FROM keyed) AND current_id IN (FROM keyed)
