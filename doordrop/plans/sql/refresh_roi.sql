SELECT upload_id, 'new' AS change, error_code, parent_id FROM screen_roi_uploads
