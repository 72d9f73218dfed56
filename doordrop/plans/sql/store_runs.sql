SELECT
    upload_id,
    category,
    report_label,
    profile_mode,
    driver,
    regexp_extract(driver, '(?s)^[[:space:]]*\$*[[:space:]]*(.*?)[[:space:]]*%?[[:space:]]*$', 1) AS driver_label,
    (SELECT count(*) FROM score_routes AS part WHERE part.upload_id = run.upload_id) AS route_count,
    (SELECT count(*) FROM audit_summary AS part WHERE part.upload_id = run.upload_id) AS audit_count,
    (SELECT count(*) FROM audit_details AS part WHERE part.upload_id = run.upload_id) AS clipped_count,
    (SELECT count(*) FROM profile_notes AS part WHERE part.upload_id = run.upload_id) AS note_count,
    (SELECT count(*) FROM stored_profiles AS part WHERE part.upload_id = run.upload_id) AS profile_count,
    (SELECT coalesce(sum(composite_score), 0) FROM score_routes AS part WHERE part.upload_id = run.upload_id)
        AS score_sum
FROM accepted_runs AS run
