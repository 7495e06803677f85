WITH {{listed}}
SELECT listed.batch_name, job_name, feed_manifest.batch_name AS feed_batch, source_directory, flag, count(*) AS rules
FROM listed JOIN feed_manifest ON table_name = job_name
GROUP BY ALL
