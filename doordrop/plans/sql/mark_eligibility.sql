SELECT
    upload_id,
    row_no,
    if(failures IS NULL, 'Included', 'Excluded') AS status,
    CASE WHEN max_penetration IS NOT NULL AND 'House Penetration%' IN present
        THEN if(house_penetration > max_penetration, '⚠️ Above Max Penetration', '')
    END AS penetration_flag
FROM clean_routes
JOIN report_jobs USING (upload_id)
LEFT JOIN (SELECT DISTINCT upload_id, row_no, failures FROM filter_failures) USING (upload_id, row_no)
