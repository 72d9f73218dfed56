WITH cells AS (
    SELECT *, raw IS NULL OR regexp_full_match(raw, '[[:space:]]*') AS is_blank
    FROM route_rows UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (upload_id, row_no))))
    JOIN predictor_values USING (upload_id, row_no, column_name)
)
SELECT
    upload_id,
    heading,
    count(*) AS row_count,
    count(*) FILTER (is_blank) AS blank_count,
    count(*) FILTER (value IS NULL AND NOT is_blank) AS rejected_count,
    count(value) AS usable_count,
    arg_min(raw, row_no) FILTER (value IS NULL AND NOT is_blank) AS first_rejected
FROM cells
GROUP BY ALL
