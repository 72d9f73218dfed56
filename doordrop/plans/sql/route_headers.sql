-- Each column of a route report with its header. Places 5 to 14 are the predictors.
SELECT *, place BETWEEN 5 AND 14 AS is_predictor, place BETWEEN 9 AND 13 AS is_driver
FROM (VALUES
    (1, 'geocode', 'Geocode'), (2, 'zip_code', 'Zip Code'), (3, 'state_code', 'State'),
    (4, 'city', 'City'), (5, 'income', '$ Income'), (6, 'home_value', '$ Home Value'),
    (7, 'owner_occupied', 'Owner Occupied'), (8, 'year_built', 'Median Year Structure Built'),
    (9, 'house_count', 'House Count'), (10, 'house_penetration', 'House Penetration%'),
    (11, 'total_spend', '$ Total Spend'), (12, 'total_visits', 'Total Visits'),
    (13, 'average_order', '$ Average Order'), (14, 'distance_miles', 'Distance'),
    (15, 'vehicles_5', '5+ Vehicles'), (16, 'vehicles_4', '% 4 Vehicles'),
    (17, 'vehicles_3', '% 3 Vehicles'), (18, 'vehicles_2', '% 2 Vehicles'),
    (19, 'vehicles_1', '% 1 Vehicle'), (20, 'vehicles_0', '% No Vehicle'),
    (21, 'children', '% Children'), (22, 'selected', 'Selected'),
    (23, 'customer_count', 'Customer Count'), (24, 'available', 'Available'),
    (25, 'potential', 'Potential'), (26, 'sfdu', 'SFDU'), (27, 'po_box_res', 'PO Box Res'),
    (28, 'seasonal', 'Seasonal'), (29, 'customer_penetration', 'Customer Penetration%'),
    (30, 'residence_count', 'Residence Count'), (31, 'business_count', 'Business Count'),
    (32, 'postal_rates', 'Postal Rates'), (33, 'addl_postage', '$ Add’l Postage'),
    (34, 'renter_occupied', '%Renter Occupied'), (35, 'mfdu', 'MFDU'), (36, 'trailers', 'Trailers'),
    (37, 'segment_name', 'Segment Name'), (38, 'residence', 'Residence'),
    (39, 'married', '% Married, Spouse Present'), (40, 'revenue', 'Revenue'), (41, 'notes', 'Notes')
) AS listed(place, column_name, heading)
