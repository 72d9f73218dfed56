SELECT
    upload_id,
    trunc(coalesce(fsum(house_count) FILTER (zip_code IS NOT NULL), 0)) AS house_count,
    coalesce(sum(total_spend) FILTER (zip_code IS NOT NULL), 0) AS total_spend,
    count(DISTINCT zip_code) AS zip_count,
    count(row_no) AS geocode_count,
    count(DISTINCT city) AS city_count
FROM upload_jobs LEFT JOIN clean_routes USING (upload_id)
WHERE job_mode = 'score'
GROUP BY ALL
