WITH {{feeds}},
file_scores AS (
    SELECT job_name, file_id, count(*) AS total, bool_and(is_clean) AS all_clean FROM judged GROUP BY ALL
)
SELECT job_name, file_path,
       CASE WHEN arrived_at < '2025-03-30 12:00:00' THEN 1 WHEN arrived_at < '2025-03-31 12:00:00' THEN 2 ELSE 3 END
           AS run_no,
       if(header_ok AND coalesce(all_clean, true), 'loaded', 'refused') AS status,
       if(header_ok AND all_clean, total, 0) AS published_rows
FROM deliveries LEFT JOIN file_scores USING (job_name, file_id)
WHERE enabled AND usable
