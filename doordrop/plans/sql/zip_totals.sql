SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY round(selected, 4) DESC, zip_code)::INT AS place
FROM (
    SELECT
        upload_id,
        zip_code,
        first(city ORDER BY route_rank) FILTER (city IS NOT NULL) AS city,
        coalesce(sum(selected), 0) AS selected,
        coalesce(sum(house_count), 0) AS house_count,
        coalesce(sum(total_spend), 0) AS total_spend
    FROM clean_routes JOIN score_routes USING (upload_id, row_no)
    WHERE zip_code IS NOT NULL
    GROUP BY ALL
)
