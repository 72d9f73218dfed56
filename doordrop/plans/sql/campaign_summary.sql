SELECT
    *,
    if(mailing_qty > 0, responded / mailing_qty, NULL) AS response_rate,
    if(mailing_qty > 0 AND expense > 0, revenue / expense, NULL) AS roas
FROM (
    SELECT
        upload_id,
        geocode,
        count(*) AS times_mailed,
        coalesce(sum(COLUMNS(['mailing_qty', 'ros', 'responded', 'revenue', 'expense'])), 0),
        strftime(max(mailed_at), '%m-%d-%Y') AS last_mailed
    FROM clean_mailings
    WHERE geocode IS NOT NULL
    GROUP BY upload_id, geocode
)
