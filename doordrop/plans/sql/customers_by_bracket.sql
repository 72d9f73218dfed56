SELECT upload_id, dimension, place, label, coalesce(sum(customer_count), 0) AS amount, count(row_no) AS route_count
FROM bracket_routes LEFT JOIN clean_routes USING (upload_id, row_no)
WHERE 'Customer Count' IN present
GROUP BY ALL
