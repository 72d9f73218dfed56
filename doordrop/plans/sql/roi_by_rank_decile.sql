SELECT
    *,
    if(mailing_qty > 0, responded / mailing_qty, NULL) AS response_rate,
    if(mailing_qty > 0 AND expense > 0, revenue / expense, NULL) AS roas
FROM (
    SELECT
        category,
        (1 + 10 * (route_rank - 1) // size)::INT AS decile,
        count(*) AS route_count,
        sum(COLUMNS(['mailing_qty', 'responded', 'revenue', 'expense']))
    FROM mailed_routes
    JOIN (
        SELECT upload_id AS parent_id, category, count(*) AS size
        FROM route_rows JOIN uploads USING (upload_id)
        GROUP BY ALL
    ) USING (parent_id)
    GROUP BY category, decile
)
