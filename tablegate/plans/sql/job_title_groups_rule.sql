WITH listed AS (SELECT DISTINCT job_title FROM people WHERE year(date_of_birth) IN (1992, 1993, 1995, 2021)),
recent AS (SELECT DISTINCT job_title FROM people WHERE year(date_of_birth) = 2021)
SELECT *, listed_groups + recent_groups AS cnt, {{status cnt = 0}} AS status
FROM (SELECT (SELECT count(*) FROM listed) AS listed_groups, (SELECT count(*) FROM recent) AS recent_groups)
