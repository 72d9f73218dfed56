WITH numbers AS (
    SELECT
        upload_id,
        count(*) FILTER (section = 'weights') AS weight_count,
        sum(number) FILTER (section = 'weights') AS weight_sum,
        map_from_entries(list((name, number)) FILTER (section = 'failFilters')) AS limits
    FROM spec_numbers
    GROUP BY ALL
),
texts AS (
    SELECT *, list_transform(
        ['$.profile.mode', '$.profile.driver', '$.clientName', '$.originalName'],
        lambda path: if(json_type(spec, path) = 'VARCHAR', json_extract_string(spec, path), NULL)
    ) AS text
    FROM upload_jobs
),
files AS (SELECT *, string_split(coalesce(nullif(text[4], ''), input_ref), '/')[-1] AS file FROM texts)
SELECT
    upload_id,
    job_mode,
    spec IS NOT NULL AS spec_ok,
    coalesce(weight_count, 0)::INT AS weight_count,
    coalesce(weight_sum, 0) AS weight_sum,
    limits['min_income'] AS min_income,
    limits['max_income'] AS max_income,
    limits['max_distance'] AS max_distance,
    limits['min_owner'] AS min_owner,
    limits['max_penetration'] AS max_penetration,
    text[1] AS profile_mode,
    text[2] AS driver,
    coalesce(
        nullif(regexp_replace(text[3], '^[[:space:]]+|[[:space:]]+$', '', 'g'), ''),
        if(contains(ltrim(file, '.'), '.'), regexp_replace(file, '\.[^.]*$', ''), file)
    ) AS report_label
FROM files LEFT JOIN numbers USING (upload_id)
