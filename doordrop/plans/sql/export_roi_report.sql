WITH files AS (SELECT upload_id, parent_id FROM screen_roi_uploads WHERE accepted),
parts AS (
    SELECT upload_id, 'ranked_roi' AS sheet, 1 AS lines FROM measure_roi
    UNION ALL SELECT upload_id, 'campaigns', 1 FROM campaign_summary JOIN files USING (upload_id)
    UNION ALL SELECT files.upload_id, sheet, row_count
        FROM files JOIN export_report AS parent ON parent.upload_id = parent_id
        WHERE sheet IN ('notes', 'audit', 'profiles', 'clipped')
    UNION ALL SELECT upload_id, 'brackets', count(*) FROM roi_revenue_by_bracket GROUP BY ALL HAVING count(*) = 12
    UNION ALL SELECT upload_id, 'dashboard', 1 FROM roi_revenue_by_bracket
    UNION ALL SELECT files.upload_id, 'dashboard', 1
        FROM files JOIN build_dashboard AS parent ON parent.upload_id = parent_id
        WHERE panel NOT LIKE 'revenue%'
)
SELECT upload_id, sheet, sum(lines)::BIGINT AS row_count FROM parts GROUP BY ALL
