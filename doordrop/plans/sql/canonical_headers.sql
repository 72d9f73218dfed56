WITH spellings AS (
    SELECT
        heading,
        array_to_string(regexp_extract_all(lower(replace(heading, 'İ', 'i ')), '[a-z0-9]+'), '_') AS name,
        count(DISTINCT upload_id) AS upload_count
    FROM (SELECT upload_id, unnest(headers) AS heading FROM uploads)
    WHERE heading IS NOT NULL
    GROUP BY ALL
)
SELECT
    heading,
    coalesce(name, '') AS snake_name,
    array_to_string(
        list_transform(string_split(snake_name, '_'), lambda word: upper(word[1]) || word[2:]), ' '
    ) AS title_name,
    upload_count,
    count(*) OVER (PARTITION BY name) AS spelling_count
FROM spellings
