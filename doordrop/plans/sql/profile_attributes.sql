-- The attributes of each category's customer profile.
SELECT place, attribute, note, unnest(categories) AS category
FROM (VALUES
    (1, '$ Income', 'Ideal Income:', ['Home Services', 'Automotive']),
    (2, '$ Home Value', 'Ideal Home Value:', ['Home Services', 'Automotive']),
    (3, 'Owner Occupied', 'Ideal Owner Occupied:', ['Home Services', 'Automotive']),
    (4, 'Median Year Structure Built', 'Ideal Median Year Built:', ['Home Services']),
    (5, 'Distance', 'Ideal Distance:', ['Home Services', 'Automotive']),
    (6, 'Vehicle Density Score', 'Ideal Vehicle Density Score:', ['Automotive']),
    (7, '% Children', 'Ideal % Children:', ['Automotive'])
) AS listed(place, attribute, note, categories)
