WITH {{feeds}}
SELECT {{customer}}, if(is_malformed, line_text, NULL) AS rejected_record
FROM judged
WHERE job_name = 'ACCOUNT_HOLDERS'
