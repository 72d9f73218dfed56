-- The routes in each bracket of each report. An empty bracket has one row without a route.
SELECT job.upload_id, present, dimension, place, label, cell.row_no
FROM (SELECT *, unnest(present) AS heading FROM upload_jobs WHERE job_mode = 'score') AS job
JOIN value_brackets USING (heading)
LEFT JOIN predictor_values AS cell
    ON cell.upload_id = job.upload_id AND cell.heading = job.heading
    AND value >= start AND value <= coalesce(finish, 'inf'::DOUBLE)
