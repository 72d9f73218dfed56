WITH identifiers AS (
    SELECT upload_id, row_no, nullif(regexp_replace(
        regexp_replace(COLUMNS(['geocode', 'zip_code']), '^[[:space:]]+|[[:space:]]+$', '', 'g'),
        '^(\d+)\.0+$', '\1'), '')
    FROM route_rows
),
parsed AS (
    SELECT upload_id, row_no, try_cast(regexp_extract(
        regexp_replace(COLUMNS([
            'income', 'home_value', 'owner_occupied', 'house_count', 'house_penetration', 'total_spend',
            'total_visits', 'average_order', 'distance_miles', 'vehicles_5', 'vehicles_4', 'vehicles_3',
            'vehicles_2', 'vehicles_1', 'vehicles_0', 'children', 'selected', 'customer_count',
            'available', 'potential', 'sfdu', 'po_box_res', 'seasonal', 'customer_penetration',
            'residence_count', 'business_count'
        ]), '[,$%]', '', 'g'),
        '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1) AS DOUBLE)
    FROM route_rows
),
numbers AS (
    SELECT upload_id, row_no,
        nullif(nullif(COLUMNS(* EXCLUDE (upload_id, row_no)), 'inf'::DOUBLE), '-inf'::DOUBLE)
    FROM parsed
),
raw AS (
    SELECT route_rows.*, if(category = 'Automotive', 100, 1) AS unit
    FROM route_rows LEFT JOIN uploads USING (upload_id)
)
SELECT
    upload_id, row_no, i.geocode, i.zip_code, state_code, city,
    n.income, n.home_value, n.owner_occupied, y.year_built,
    n.house_count, n.house_penetration, n.total_spend, n.total_visits, n.average_order, n.distance_miles,
    n.vehicles_5 / unit AS vehicles_5, n.vehicles_4 / unit AS vehicles_4, n.vehicles_3 / unit AS vehicles_3,
    n.vehicles_2 / unit AS vehicles_2, n.vehicles_1 / unit AS vehicles_1, n.vehicles_0 / unit AS vehicles_0,
    n.children / unit AS children,
    n.selected, n.customer_count, n.available, n.potential, n.sfdu, n.po_box_res, n.seasonal,
    n.customer_penetration, n.residence_count, n.business_count,
    postal_rates, addl_postage, renter_occupied, mfdu, trailers, segment_name, residence, married,
    revenue, notes
FROM raw
JOIN identifiers AS i USING (upload_id, row_no)
JOIN numbers AS n USING (upload_id, row_no)
JOIN clean_year_built AS y USING (upload_id, row_no)
