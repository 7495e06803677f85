WITH {{feeds}}
SELECT batch_name, count(job_name) AS feeds, count(*) FILTER (NOT passed) AS failed_feeds,
       CAST(coalesce(sum(records) FILTER (passed), 0) AS BIGINT) AS records_published,
       CAST(failed_feeds > 0 AS INT) AS exit_code
FROM (SELECT unnest(['DAILY_CORE', 'MONTH_END', 'RETIRED', 'NO_SUCH_BATCH']) AS batch_name)
LEFT JOIN (SELECT * FROM outcomes WHERE enabled) USING (batch_name)
GROUP BY batch_name
