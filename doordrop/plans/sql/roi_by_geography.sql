WITH placed AS (
    SELECT coalesce(state_code, '') AS state_code, coalesce(zip_code, '') AS zip_code,
        mailing_qty, responded, mailed.revenue, expense
    FROM mailed_routes AS mailed
    JOIN clean_routes AS route ON route.upload_id = parent_id AND route.row_no = mailed.row_no
),
grains AS (
    SELECT 'zip' AS grain, * FROM placed
    UNION ALL SELECT 'state', * REPLACE ('' AS zip_code) FROM placed
    UNION ALL SELECT 'all', * REPLACE ('' AS state_code, '' AS zip_code) FROM placed
)
SELECT
    *,
    if(mailing_qty > 0, responded / mailing_qty, NULL) AS response_rate,
    if(mailing_qty > 0 AND expense > 0, revenue / expense, NULL) AS roas
FROM (
    SELECT grain, state_code, zip_code, count(*) AS route_count,
        sum(COLUMNS(['mailing_qty', 'responded', 'revenue', 'expense']))
    FROM grains
    GROUP BY grain, state_code, zip_code
)
