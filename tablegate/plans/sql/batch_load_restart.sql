WITH {{feeds}}
SELECT batch_name, job_name, {{status passed}} AS status, if(passed, records, NULL) AS published_rows
FROM outcomes
WHERE enabled AND batch_name IN ('DAILY_CORE', 'DAILY_HOLDERS', 'WEEKLY_PARTNERS')
