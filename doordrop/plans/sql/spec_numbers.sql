-- The numeric entries in the three objects of a spec that hold numbers.
WITH sections AS (
    SELECT upload_id, section, json_extract(spec, '$.' || section) AS content
    FROM (SELECT *, unnest(['weights', 'failFilters', 'profile.idealValues']) AS section FROM upload_jobs)
),
entries AS (
    SELECT upload_id, section, unnest(map_entries(try_cast(content AS MAP(VARCHAR, JSON)))) AS entry
    FROM sections
    WHERE json_type(content) = 'OBJECT'
)
SELECT upload_id, section, entry.key AS name, try_cast(entry.value AS DOUBLE) AS number
FROM entries
WHERE json_type(entry.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
