SELECT
    upload_id,
    row_no,
    component,
    effective_weight,
    coalesce(terms.term, 0) AS term,
    effective_weight * coalesce(terms.term, 0) AS contribution
FROM route_rows
SEMI JOIN accepted_runs USING (upload_id)
JOIN effective_weights USING (upload_id)
LEFT JOIN route_terms AS terms USING (upload_id, row_no, component)
WHERE effective_weight > 0
