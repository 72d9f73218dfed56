-- Every non-null cell of the ranked reports, as a number or a text.
WITH own AS (
    UNPIVOT (
        SELECT upload_id, row_no, COLUMNS(* EXCLUDE (upload_id, row_no))::VARCHAR FROM clean_routes
    ) ON COLUMNS(* EXCLUDE (upload_id, row_no)) INTO NAME column_name VALUE cell
),
scaled AS (SELECT * FROM scaled_values JOIN scaled_columns USING (upload_id, heading)),
cells AS (
    SELECT upload_id, row_no, heading,
        if(place BETWEEN 5 AND 31, try_cast(cell AS DOUBLE), NULL) AS number,
        if(place BETWEEN 5 AND 31, NULL, cell) AS text
    FROM own JOIN route_headers USING (column_name)
    UNION ALL SELECT upload_id, row_no, heading, value, NULL FROM scaled WHERE heading LIKE '% Score'
    UNION ALL SELECT upload_id, row_no, heading || '_Norm', norm, NULL FROM scaled
    UNION ALL SELECT upload_id, row_no, 'Weighted Penetration Score_Norm', 0, NULL FROM score_routes
        WHERE upload_id NOT IN (SELECT upload_id FROM scaled_columns WHERE heading = 'Weighted Penetration Score')
    UNION ALL SELECT upload_id, row_no, 'Customer Profile Match Score', match_score, NULL FROM profile_match_score
    UNION ALL SELECT upload_id, row_no, 'Composite Score', composite_score, NULL FROM score_routes
    UNION ALL SELECT upload_id, row_no, 'Penetration Flag', NULL, penetration_flag FROM score_routes
    UNION ALL SELECT upload_id, row_no, 'Status', NULL, status FROM score_routes
)
SELECT * FROM cells SEMI JOIN report_columns USING (upload_id, heading)
WHERE number IS NOT NULL OR text IS NOT NULL
