-- One row per route and predictor, nulls included.
SELECT upload_id, row_no, column_name, heading, is_driver, value
FROM (
    SELECT upload_id, row_no, income, home_value, owner_occupied, year_built::DOUBLE AS year_built,
        house_count, house_penetration, total_spend, total_visits, average_order, distance_miles
    FROM clean_routes
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (upload_id, row_no))))
JOIN route_headers USING (column_name)
