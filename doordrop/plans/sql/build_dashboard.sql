SELECT * FROM (
    SELECT upload_id, 'kpis' AS panel, unnest([1, 2, 3, 4, 5]) AS place,
        unnest(['house_count', 'total_spend', 'zip_count', 'geocode_count', 'city_count']) AS label,
        unnest([house_count, total_spend, zip_count, geocode_count, city_count]) AS amount,
        NULL::VARCHAR AS detail
    FROM dashboard_kpis
    UNION ALL SELECT upload_id, 'zip_' || metric, place, label, amount, NULL FROM top_zips
    UNION ALL SELECT upload_id, 'route_' || metric, place, label, amount, NULL FROM top_routes
    UNION ALL SELECT upload_id, 'revenue_' || dimension, place, label, amount, NULL FROM revenue_by_bracket
    UNION ALL SELECT upload_id, 'customers_' || dimension, place, label, amount, NULL FROM customers_by_bracket
    UNION ALL SELECT upload_id, 'histogram', place, label, route_count, NULL FROM score_histogram
    UNION ALL SELECT upload_id, 'profile', place, note, ideal, profile_mode FROM profile_notes
) SEMI JOIN accepted_runs USING (upload_id)
