SELECT
    upload_id,
    geocode,
    count(*) AS row_count,
    min(row_no) AS first_row_no,
    max(row_no) AS last_row_no,
    count(DISTINCT (
        income, home_value, owner_occupied, year_built, house_count, house_penetration, total_spend,
        total_visits, average_order, distance_miles
    )) AS variant_count
FROM clean_routes
WHERE geocode IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
