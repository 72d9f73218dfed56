-- The profiles that are saved with a run: those of all its drivers, if it learns from one.
SELECT * FROM driver_profiles
WHERE upload_id IN (
    SELECT upload_id FROM accepted_runs JOIN driver_profiles USING (upload_id, driver)
    WHERE profile_mode = 'Dynamic (from file)'
)
