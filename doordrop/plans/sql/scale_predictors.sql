PIVOT (SELECT upload_id, row_no, column_name, norm FROM scaled_values JOIN route_headers USING (heading))
ON column_name IN (
    'income', 'home_value', 'owner_occupied', 'year_built', 'house_count', 'house_penetration',
    'total_spend', 'total_visits', 'average_order', 'distance_miles'
)
USING max(norm) AS norm
