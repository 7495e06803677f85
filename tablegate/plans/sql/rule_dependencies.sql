WITH {{listed}},
needed AS (
    SELECT batch_name, lower(job_name) AS table_name FROM feed_manifest
    UNION SELECT batch_name, lower(table_name) FROM listed
)
SELECT *, table_name IN ('subscribers', 'account_holders', 'people') AS is_present,
       bool_and(is_present) OVER (PARTITION BY batch_name) AS batch_ready
FROM needed
