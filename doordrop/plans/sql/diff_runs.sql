WITH placed AS (SELECT upload_id, heading FROM report_columns WHERE place IS NOT NULL),
shared AS (
    SELECT pair_id, heading FROM comparable_pairs JOIN placed ON upload_id = original_id
    INTERSECT
    SELECT pair_id, heading FROM comparable_pairs JOIN placed ON upload_id = current_id
)
SELECT
    pair_id,
    shared.heading,
    count(before) AS compared_count,
    count(*) FILTER (
        a.text IS DISTINCT FROM b.text
        OR (a.number IS NULL) != (b.number IS NULL)
        OR abs(a.number - b.number) > 1e-9
    ) AS mismatch_count
FROM shared
LEFT JOIN aligned_routes USING (pair_id)
LEFT JOIN report_cells AS a ON a.upload_id = original_id AND a.row_no = before.row_no AND a.heading = shared.heading
LEFT JOIN report_cells AS b ON b.upload_id = current_id AND b.row_no = after.row_no AND b.heading = shared.heading
GROUP BY ALL
