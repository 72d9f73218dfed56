WITH a AS (SELECT * FROM comparable_pairs JOIN build_dashboard ON upload_id = original_id),
b AS (SELECT * FROM comparable_pairs JOIN build_dashboard ON upload_id = current_id)
SELECT
    pair_id,
    panel,
    place,
    CASE
        WHEN b.upload_id IS NULL THEN 'original_only'
        WHEN a.upload_id IS NULL THEN 'current_only'
        WHEN replace(a.label, '$', '') != replace(b.label, '$', '') OR a.detail IS DISTINCT FROM b.detail
            THEN 'label'
        WHEN (a.amount IS NULL) != (b.amount IS NULL) OR abs(a.amount - b.amount)
            > coalesce(a.float_tolerance, 1e-6) + 1e-12 * greatest(abs(a.amount), abs(b.amount))
            THEN 'amount'
    END AS difference,
    a.label AS original_label,
    b.label AS current_label,
    a.amount AS original_amount,
    b.amount AS current_amount
FROM a FULL JOIN b USING (pair_id, panel, place)
WHERE difference IS NOT NULL
