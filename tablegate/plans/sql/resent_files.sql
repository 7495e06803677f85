WITH {{feeds}},
contents AS (
    SELECT job_name, file_id, file_path, arrived_at, list(line_text ORDER BY line_text) AS texts, count(*) AS records
    FROM landed WHERE enabled GROUP BY ALL
)
SELECT job_name, file_path, first_value(file_path) OVER copies AS original_path, records
FROM contents
WINDOW copies AS (PARTITION BY job_name, texts ORDER BY arrived_at, file_id)
QUALIFY row_number() OVER copies > 1
