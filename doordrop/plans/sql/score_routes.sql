SELECT
    upload_id,
    row_no,
    geocode,
    composite_score,
    status,
    penetration_flag,
    row_number() OVER (
        PARTITION BY upload_id ORDER BY status DESC, round(composite_score, 9) DESC, row_no
    ) AS route_rank
FROM (SELECT upload_id, row_no, sum(contribution) AS composite_score FROM score_contributions GROUP BY ALL)
JOIN clean_routes USING (upload_id, row_no)
JOIN mark_eligibility USING (upload_id, row_no)
