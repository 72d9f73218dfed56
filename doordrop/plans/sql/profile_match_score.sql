SELECT
    upload_id,
    row_no,
    avg(if(value IS NULL, 0, least(1, greatest(0,
        1 - if(heading = 'Distance', value - ideal, ideal - value) / greatest(abs(ideal), 1e-9)
    )))) AS match_score,
    count(*)::INT AS attribute_count
FROM usable_ideals JOIN route_values USING (upload_id, heading)
GROUP BY ALL
