WITH cells AS (
    SELECT
        upload_id,
        row_no,
        regexp_replace(year_built, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS text,
        if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(text AS DOUBLE), NULL)
            AS number,
        CASE
            WHEN number BETWEEN 1800 AND 2028 THEN 'year'
            WHEN number BETWEEN 1 AND 60000 THEN 'serial'
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}') THEN 'date'
        END AS rule
    FROM route_rows
),
years AS (
    SELECT *, CASE rule
        WHEN 'year' THEN round_even(number, 0)
        WHEN 'serial' THEN year(DATE '1899-12-30' + floor(number)::INT)
        WHEN 'date' THEN year(try_strptime(text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y']))
    END AS built
    FROM cells
)
SELECT
    upload_id,
    row_no,
    if(built BETWEEN 1800 AND 2028, built, NULL)::INT AS year_built,
    if(built BETWEEN 1800 AND 2028, rule, NULL) AS read_as
FROM years
