WITH {{feeds}}
SELECT {{customer}}
FROM landed
WHERE job_name = 'SUBSCRIBERS' AND job_name IN (SELECT job_name FROM outcomes WHERE passed)
