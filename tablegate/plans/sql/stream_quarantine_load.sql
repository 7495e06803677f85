WITH {{feeds}}
SELECT file_id, line_no, if(is_clean AND header_ok, 'published', 'quarantine') AS destination,
       {{integer fields[1]}} AS row_index, fields[2] AS customer_id, {{date trim(fields[11], ' ')}} AS subscription_date,
       if(destination = 'quarantine', line_text, NULL) AS raw_line
FROM judged
WHERE job_name = 'ACCOUNT_HOLDERS'
