SELECT
    * EXCLUDE (last_received_at),
    if(mailing_qty > 0, responded / mailing_qty, NULL) AS response_rate,
    if(mailing_qty > 0 AND expense > 0, revenue / expense, NULL) AS roas,
    last_received_at
FROM (
    SELECT
        date_trunc('week', mailed_at)::DATE AS week_start,
        count(*) AS line_count,
        coalesce(sum(COLUMNS(['mailing_qty', 'responded', 'revenue', 'expense'])), 0),
        max(received_at) AS last_received_at
    FROM clean_mailings
    WHERE mailed_at IS NOT NULL
    GROUP BY week_start
)
