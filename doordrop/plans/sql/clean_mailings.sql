WITH parsed AS (
    SELECT
        upload_id,
        received_at,
        regexp_replace(COLUMNS(['campaigns', 'in_homes_week']), '^[[:space:]]+|[[:space:]]+$', '', 'g'),
        nullif(nullif(try_cast(regexp_extract(
            COLUMNS(['mailing_qty', 'ros', 'responded', 'revenue', 'expense', 'response']),
            '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
        ) AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)
    FROM mailings
),
dated AS (
    SELECT *, try_strptime(
        regexp_extract(in_homes_week, '^(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4})$'),
        ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y']
    ) AS moment
    FROM parsed
)
SELECT
    upload_id,
    nullif(regexp_replace(campaigns, '^(\d+)\.0+$', '\1'), '') AS geocode,
    mailing_qty, ros, responded, revenue, expense, response,
    if(year(moment) BETWEEN 1678 AND 2261, moment, NULL) AS mailed_at,
    received_at
FROM dated
