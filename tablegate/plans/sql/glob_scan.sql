WITH {{feeds}},
takers AS (SELECT file_id, list(job_name ORDER BY job_name) AS jobs FROM deliveries WHERE enabled GROUP BY file_id),
sizes AS (SELECT file_id, count(*) AS total FROM feed_lines WHERE trim(line_text, ' ') <> '' GROUP BY file_id)
SELECT file_path, coalesce(jobs, []) AS job_names, coalesce(total, 0) AS records
FROM feed_files LEFT JOIN takers USING (file_id) LEFT JOIN sizes USING (file_id)
