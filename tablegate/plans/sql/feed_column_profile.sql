WITH {{feeds}},
frequencies AS (SELECT job_name, column_no, raw, count(*) AS times FROM cells GROUP BY ALL)
SELECT job_name, column_name,
       CAST(coalesce(sum(times) FILTER (raw IS NULL), 0) AS BIGINT) AS null_count, count(raw) AS distinct_count,
       CAST(min(length(raw)) AS INT) AS min_length, CAST(max(length(raw)) AS INT) AS max_length,
       first(raw ORDER BY times DESC, raw) FILTER (raw IS NOT NULL) AS top_value,
       coalesce(max(times) FILTER (raw IS NOT NULL), 0) AS top_count
FROM readable JOIN sheet_columns USING (sheet_name) LEFT JOIN frequencies USING (job_name, column_no)
GROUP BY job_name, column_name
