SELECT
    upload_id,
    heading,
    if(layout.place IS NULL, NULL, row_number() OVER (PARTITION BY upload_id ORDER BY layout.place, heading))::INT
        AS place
FROM result_headings
JOIN accepted_runs USING (upload_id)
LEFT JOIN report_layouts AS layout USING (category, heading)
WHERE layout.heading IS NULL OR layout.place IS NOT NULL
