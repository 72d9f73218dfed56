WITH lines AS (
    SELECT upload_id, note AS label, [profile_mode] AS texts, [ideal] AS numbers FROM profile_notes
    UNION ALL
    SELECT upload_id, heading, [has_outliers::VARCHAR, clipped_count::VARCHAR, preview], [lower_fence, upper_fence]
    FROM audit_summary
),
a AS (SELECT pair_id, lines.* FROM comparable_pairs JOIN lines ON upload_id = original_id),
b AS (SELECT pair_id, lines.* FROM comparable_pairs JOIN lines ON upload_id = current_id)
SELECT
    pair_id,
    label,
    CASE WHEN b.upload_id IS NULL THEN 'original_only' WHEN a.upload_id IS NULL THEN 'current_only' ELSE 'both' END
        AS presence,
    if(presence != 'both', 1,
        len(list_filter(list_zip(a.texts, b.texts), lambda two: two[1] IS DISTINCT FROM two[2]))
        + len(list_filter(list_zip(a.numbers, b.numbers), lambda two:
            (two[1] IS NULL) != (two[2] IS NULL)
            OR abs(two[1] - two[2]) > 1e-9 + 1e-12 * greatest(abs(two[1]), abs(two[2]))))
    )::INT AS diff_count
FROM a FULL JOIN b USING (pair_id, label)
