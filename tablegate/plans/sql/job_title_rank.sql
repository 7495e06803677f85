SELECT job_title, count(*) AS cnt, CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INT) AS ranked
FROM people
GROUP BY job_title
