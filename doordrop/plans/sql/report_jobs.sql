-- Each route report with its verdict, its parsed spec and the profile mode in force.
SELECT
    upload_jobs.*,
    specs.* EXCLUDE (upload_id, job_mode, profile_mode),
    accepted,
    if(preset = 'No History', 'Fixed Standard', specs.profile_mode) AS profile_mode
FROM upload_jobs
JOIN parse_job_specs AS specs USING (upload_id)
JOIN screen_score_uploads USING (upload_id)
