WITH {{feeds}}
SELECT job_name, file_path, CAST(len(fields) AS INT) AS found_fields, width AS expected_fields, count(*) AS records
FROM landed
WHERE enabled AND usable AND len(fields) <> width
GROUP BY ALL
