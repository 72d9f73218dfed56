WITH medians AS (
    SELECT upload_id, driver, heading AS attribute, median(value) AS middle, count(*) AS route_count
    FROM top_quartile_routes JOIN route_values USING (upload_id, row_no)
    GROUP BY ALL
),
expected AS (
    SELECT upload_id, unnest(present) AS driver, attribute
    FROM report_jobs JOIN profile_attributes USING (category)
)
SELECT
    upload_id,
    driver,
    attribute,
    if(attribute = 'Median Year Structure Built', round_even(middle, 0), middle) AS ideal,
    coalesce(route_count, 0) AS route_count
FROM expected LEFT JOIN medians USING (upload_id, driver, attribute)
WHERE driver IN (SELECT heading FROM route_headers WHERE is_driver)
