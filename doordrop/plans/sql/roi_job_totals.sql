WITH campaign_headings AS (
    SELECT upload_id, unnest([
        'Times Mailed To', 'Overall Mailing Qty', 'Overall RO''s', 'Overall Responded', 'Overall Revenue',
        'Overall Expense', if('In Homes Week Of' IN present, 'Most Recent Mailed To', NULL), 'Response Rate',
        'Overall ROAS', 'Response Rate %'
    ]) AS heading
    FROM upload_jobs
),
merged_headings AS (
    SELECT * FROM campaign_headings
    UNION SELECT file.upload_id, heading
        FROM screen_roi_uploads AS file JOIN result_headings AS parent ON parent.upload_id = file.parent_id
),
totals AS (
    SELECT
        upload_id,
        (SELECT count(heading)::INT FROM merged_headings AS part WHERE part.upload_id = file.upload_id) AS column_count,
        (SELECT count(*) FROM measure_roi AS part WHERE part.upload_id = file.upload_id) AS merged_count,
        (SELECT count(*) FROM campaign_summary AS part WHERE part.upload_id = file.upload_id) AS summary_count,
        (SELECT count(times_mailed) FROM measure_roi AS part WHERE part.upload_id = file.upload_id) AS mailed_count,
        (SELECT coalesce(sum(revenue), 0) FROM campaign_summary AS part WHERE part.upload_id = file.upload_id)
            AS summary_revenue
    FROM screen_roi_uploads AS file
    WHERE accepted
)
SELECT * EXCLUDE (accepted) FROM screen_roi_uploads LEFT JOIN totals USING (upload_id)
