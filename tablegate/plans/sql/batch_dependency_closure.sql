WITH RECURSIVE {{listed}},
direct AS (
    SELECT DISTINCT listed.batch_name AS source, feed_manifest.batch_name AS target
    FROM listed JOIN feed_manifest ON lower(table_name) = lower(job_name)
),
walks AS (
    SELECT source, target, 1 AS steps FROM direct
    UNION
    SELECT walks.source, direct.target, steps + 1
    FROM walks JOIN direct ON walks.target = direct.source
    WHERE steps < (SELECT count(*) FROM direct)
),
reach AS (SELECT source, target, min(steps) AS distance FROM walks WHERE source <> target GROUP BY ALL)
SELECT source AS batch_name, target AS upstream_batch, distance,
       EXISTS (SELECT 1 FROM reach AS back WHERE back.source = reach.target AND back.target = reach.source) AS in_cycle
FROM reach
