WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY upload_id) AS size
    FROM (SELECT DISTINCT upload_id, geocode FROM clean_routes WHERE geocode IS NOT NULL)
)
SELECT
    a.upload_id AS upload_a,
    b.upload_id AS upload_b,
    a.size AS count_a,
    b.size AS count_b,
    count(*) AS shared_count,
    count(*) / (a.size + b.size - count(*)) AS overlap
FROM members AS a JOIN members AS b ON a.geocode = b.geocode AND a.upload_id < b.upload_id
GROUP BY a.upload_id, b.upload_id, a.size, b.size
HAVING overlap >= 0.5
