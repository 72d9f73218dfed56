-- Each upload with its mode, the headers it has, and its spec if that is a JSON object.
SELECT
    * EXCLUDE (spec_text),
    if(lower(kind) = 'roi', 'roi', 'score') AS job_mode,
    list_distinct(coalesce(headers, [])) AS present,
    CASE
        WHEN headers IS NULL THEN 'FILE_NOT_FOUND'
        WHEN NOT (input_ref ILIKE '%.csv' OR input_ref ILIKE '%.xlsx') THEN 'UNSUPPORTED_FILE'
    END AS file_error,
    if(json_type(try_cast(spec_text AS JSON)) = 'OBJECT', try_cast(spec_text AS JSON), NULL) AS spec
FROM (SELECT *, coalesce(nullif(job_spec, ''), '{}') AS spec_text FROM uploads)
