SELECT geocode, upload_id, row_no, created_at, zip_code, state_code, city, income, home_value, owner_occupied, year_built
FROM clean_routes JOIN accepted_runs USING (upload_id)
WHERE geocode IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY geocode ORDER BY created_at DESC, upload_id DESC, row_no DESC) = 1
