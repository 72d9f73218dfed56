WITH texts AS (
    SELECT
        row_number() OVER () AS document,
        coalesce(lang, '') AS lang,
        coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
occurrences AS (
    SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
),
kept AS (SELECT lang, term, count(*) AS lang_count FROM occurrences GROUP BY ALL HAVING count(DISTINCT document) >= 30),
sources AS (SELECT DISTINCT lang, source FROM texts),
counts AS (SELECT lang, source, term, count(*) AS used FROM occurrences GROUP BY ALL),
shares AS (
    SELECT
        lang, source, term, used,
        1 + 1000000000::HUGEINT * (coalesce(used, 0) + 5) // sum(coalesce(used, 0) + 5) OVER own AS p,
        1 + 1000000000::HUGEINT * (lang_count + 5) // sum(lang_count + 5) OVER own AS q
    FROM sources
    JOIN kept USING (lang)
    LEFT JOIN counts USING (lang, source, term)
    WINDOW own AS (PARTITION BY lang, source)
),
distances AS (
    SELECT lang, one.source, other.source AS item, sum(abs(one.p - other.p)) AS distance
    FROM shares AS one JOIN shares AS other USING (lang, term)
    GROUP BY ALL
),
pairs AS (SELECT lang, one.source, other.source AS item FROM sources AS one JOIN sources AS other USING (lang)),
findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(distance, 0)::BIGINT AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    WHERE source != item
    UNION ALL SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE used > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 50
