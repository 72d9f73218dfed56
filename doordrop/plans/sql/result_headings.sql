SELECT upload_id, unnest(present || ['Weighted Penetration Score_Norm', 'Composite Score', 'Status']) AS heading
FROM accepted_runs
UNION SELECT upload_id, unnest([heading, heading || '_Norm']) FROM scaled_columns
UNION SELECT upload_id, 'Customer Profile Match Score' FROM usable_ideals
UNION SELECT upload_id, 'Penetration Flag' FROM accepted_runs
    WHERE 'House Penetration%' IN present AND max_penetration IS NOT NULL
