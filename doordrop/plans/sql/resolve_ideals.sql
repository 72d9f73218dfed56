WITH supplied AS (
    SELECT
        upload_id,
        attribute,
        profile_mode,
        if(attribute = 'Median Year Structure Built', round_even(number, 0), number) AS ideal
    FROM report_jobs
    JOIN profile_attributes USING (category)
    JOIN spec_numbers USING (upload_id)
    WHERE profile_mode = 'Fixed Standard' AND section = 'profile.idealValues' AND name = attribute
)
SELECT * FROM supplied WHERE attribute != 'Median Year Structure Built' OR ideal BETWEEN 1800 AND 2028
UNION ALL
SELECT upload_id, attribute, profile_mode, ideal
FROM report_jobs JOIN driver_profiles USING (upload_id, driver)
WHERE profile_mode = 'Dynamic (from file)' AND ideal IS NOT NULL
