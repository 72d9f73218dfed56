WITH runnable AS (
    SELECT upload_id, present, presets.*
    FROM accepted_runs JOIN preset_weights AS presets USING (category)
    WHERE presets.preset != 'No History' AND (
        presets.preset NOT IN ('History + Suppression', 'History, No Suppression') OR list_has_all(
            present,
            ['House Count', 'House Penetration%', '$ Total Spend', 'Total Visits', '$ Average Order', 'Selected']
        )
    )
    QUALIFY abs(sum(weight) OVER (PARTITION BY upload_id, presets.preset) - 1) <= 0.010000001
),
shares AS (
    SELECT *, if(
        sum(greatest(weight, 0)) OVER run > 1e-9,
        greatest(weight, 0) / sum(greatest(weight, 0)) OVER run,
        1 / count(*) OVER run
    ) AS share
    FROM runnable
    WHERE component IN present
        OR component IN ('Weighted Penetration Score', 'Customer Profile Match Score')
        OR (component = 'Vehicle Density Score' AND category = 'Automotive')
    WINDOW run AS (PARTITION BY upload_id, preset)
),
blends AS (
    SELECT
        upload_id,
        preset,
        row_no,
        coalesce(sum(share * if(component = 'Distance', 1 - norm, norm)) FILTER (
            component != 'Weighted Penetration Score'
            OR list_has_all(present, ['$ Total Spend', 'Total Visits', 'Selected'])
        ), 0) AS scaled_part,
        coalesce(sum(share) FILTER (component = 'Customer Profile Match Score'), 0) AS match_share
    FROM shares
    JOIN route_rows USING (upload_id)
    LEFT JOIN (SELECT *, heading AS component FROM scaled_values WHERE heading != '% Children')
        USING (upload_id, row_no, component)
    GROUP BY ALL
),
matches AS (
    SELECT upload_id, driver, row_no, avg(if(value IS NULL, 0, least(1, greatest(0,
        1 - if(heading = 'Distance', value - ideal, ideal - value) / greatest(abs(ideal), 1e-9)
    )))) FILTER (ideal IS NOT NULL AND (heading IN present OR heading = 'Vehicle Density Score')) AS match_score
    FROM (SELECT *, attribute AS heading FROM driver_profiles)
    JOIN upload_jobs USING (upload_id)
    JOIN route_values USING (upload_id, heading)
    GROUP BY ALL
)
SELECT upload_id, preset, driver, row_no, scaled_part + match_share * coalesce(match_score, 0) AS composite_score
FROM blends JOIN matches USING (upload_id, row_no)
