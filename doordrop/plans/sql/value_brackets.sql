SELECT
    *,
    lead(start) OVER (PARTITION BY dimension ORDER BY place) - 1 AS finish,
    format('${:,}', start) || coalesce(format('-${:,}', finish), '+') AS label
FROM (
    SELECT dimension, heading, generate_subscripts(starts, 1)::INT AS place, unnest(starts) AS start
    FROM (VALUES
        ('income', '$ Income', [0, 40000, 75000, 150000, 175000, 250000]),
        ('home_value', '$ Home Value', [0, 150000, 250000, 400000, 750000, 1000000])
    ) AS dimensions(dimension, heading, starts)
)
