WITH picks AS (
    SELECT DISTINCT scenario_id, upload_id AS parent_id, geocode
    FROM scenario_ranks JOIN clean_routes USING (upload_id, row_no)
    WHERE in_top_quarter
)
SELECT
    *,
    if(mailing_qty > 0, responded / mailing_qty, NULL) AS response_rate,
    if(mailing_qty > 0 AND expense > 0, revenue / expense, NULL) AS roas
FROM (
    SELECT
        scenario_id,
        upload_id AS roi_upload_id,
        count(geocode) AS picked_count,
        count(times_mailed) AS mailed_count,
        coalesce(sum(COLUMNS(['mailing_qty', 'responded', 'revenue', 'expense'])), 0)
    FROM picks
    JOIN screen_roi_uploads USING (parent_id)
    LEFT JOIN campaign_summary USING (upload_id, geocode)
    WHERE accepted
    GROUP BY scenario_id, upload_id
)
