SELECT upload_id, row_no, geocode, zip_code, metric, coalesce(cell, 0) AS amount
FROM clean_routes UNPIVOT INCLUDE NULLS (cell FOR metric IN (selected, house_count, total_spend))
