SELECT count(*) FILTER (year(date_of_birth) IN (1992, 1993, 1995, 2021)) AS cnt, count(*) AS total_rows,
       {{status cnt = 0}} AS status
FROM people
