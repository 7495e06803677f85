SELECT country, count(*) AS cnt, CAST(sum(count(*)) OVER () AS BIGINT) AS total_all
FROM subscribers
WHERE row_index IS NOT NULL
GROUP BY country
