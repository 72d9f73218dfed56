SELECT
    upload_id,
    CASE WHEN geocode IS NULL THEN 'no_key' WHEN is_listed THEN 'matched' ELSE 'unmatched' END AS outcome,
    count(*) AS line_count,
    count(DISTINCT geocode) AS key_count,
    coalesce(sum(COLUMNS(['mailing_qty', 'revenue', 'expense'])), 0)
FROM clean_mailings
JOIN screen_roi_uploads USING (upload_id)
LEFT JOIN (SELECT DISTINCT upload_id AS parent_id, geocode, true AS is_listed FROM clean_routes)
    USING (parent_id, geocode)
WHERE accepted
GROUP BY upload_id, outcome
