WITH {{feeds}}
SELECT job_name, count(*) AS records, count(*) FILTER (NOT header_ok) AS header_records,
       count(*) FILTER (header_ok AND is_malformed) AS malformed,
       count(*) FILTER (header_ok AND NOT is_malformed AND NOT is_clean) AS blank_only,
       {{status bool_and(header_ok AND is_clean)}} AS status
FROM judged
WHERE enabled AND usable
GROUP BY job_name
