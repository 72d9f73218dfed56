SELECT upload_id, row_no, value AS raw_score, norm AS scaled_score
FROM scaled_values
WHERE heading = 'Weighted Penetration Score'
