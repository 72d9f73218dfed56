WITH reports AS (
    SELECT
        upload_id,
        if(category IN ('Home Services', 'Automotive'), file_error, 'UNKNOWN_CATEGORY') AS error_code,
        ['House Count', 'House Penetration%', '$ Total Spend', 'Total Visits', '$ Average Order'] AS drivers,
        if(
            category = 'Automotive',
            ['Distance', '$ Income', 'Owner Occupied', '5+ Vehicles', '% 4 Vehicles', '% 3 Vehicles',
             '% 2 Vehicles', '% 1 Vehicle', '% No Vehicle'],
            ['$ Income', '$ Home Value', 'Owner Occupied', 'Median Year Structure Built', 'Distance']
        ) || if(preset IN ('History + Suppression', 'History, No Suppression'), drivers || ['Selected'], [])
            AS required,
        MAP {'min_income': '$ Income', 'max_income': '$ Income', 'max_distance': 'Distance',
             'min_owner': 'Owner Occupied', 'max_penetration': 'House Penetration%'} AS filters,
        list_filter(required, lambda header: header NOT IN present) AS missing,
        list_filter(drivers, lambda header: header IN present) AS available,
        list_filter(map_keys(filters), lambda name: filters[name] NOT IN present) AS disabled
    FROM upload_jobs
    WHERE job_mode = 'score'
)
SELECT
    upload_id,
    error_code,
    error_code IS NULL AND missing = [] AS ok,
    if(error_code IS NULL, missing, NULL) AS missing_columns,
    if(error_code IS NULL, available, NULL) AS available_drivers,
    if(error_code IS NULL, disabled, NULL) AS disabled_filters,
    if(error_code IS NULL, coalesce(size, 0), NULL) AS row_count
FROM reports
LEFT JOIN (SELECT upload_id, count(*) AS size FROM route_rows GROUP BY ALL) USING (upload_id)
