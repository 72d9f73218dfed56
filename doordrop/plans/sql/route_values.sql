-- One row per route and value that can be scaled or profiled: predictors, derived scores, children.
WITH vehicles AS (
    SELECT upload_id, row_no, list_transform(
        list_zip(
            ['5+ Vehicles', '% 4 Vehicles', '% 3 Vehicles', '% 2 Vehicles', '% 1 Vehicle', '% No Vehicle'],
            [5 * vehicles_5, 4 * vehicles_4, 3 * vehicles_3, 2 * vehicles_2, vehicles_1, -5 * vehicles_0]
        ),
        lambda share: if(share[1] IN present, share[2], 0)
    ) AS points, children
    FROM clean_routes JOIN upload_jobs USING (upload_id)
    WHERE category = 'Automotive'
)
SELECT upload_id, row_no, heading, value FROM predictor_values
UNION ALL
SELECT upload_id, row_no, 'Weighted Penetration Score', if(selected != 0 AND isfinite(ratio), ratio, 0)
FROM (SELECT *, (total_spend + total_visits) / selected AS ratio FROM clean_routes)
UNION ALL
SELECT upload_id, row_no, 'Vehicle Density Score', list_reduce(points, lambda a, b: a + b) FROM vehicles
UNION ALL
SELECT upload_id, row_no, '% Children', children FROM vehicles
