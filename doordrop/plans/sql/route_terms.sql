SELECT upload_id, row_no, heading AS component, if(heading = 'Distance', 1 - norm, norm) AS term
FROM scaled_values JOIN scaled_columns USING (upload_id, heading)
UNION ALL
SELECT upload_id, row_no, 'Customer Profile Match Score', match_score FROM profile_match_score
