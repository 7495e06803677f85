WITH {{feeds}}
SELECT job_name, deliveries.file_path, deliveries.header_ok, count(line_no) AS records,
       count(*) FILTER (is_malformed) AS malformed,
       count(*) FILTER (NOT is_malformed AND NOT is_clean) AS blank_only,
       count(*) FILTER (is_clean) AS clean,
       deliveries.header_ok AND clean = records AS passes
FROM deliveries LEFT JOIN judged USING (job_name, file_id)
WHERE deliveries.enabled AND deliveries.usable
GROUP BY job_name, deliveries.file_path, deliveries.header_ok
