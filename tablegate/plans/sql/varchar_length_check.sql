WITH {{feeds}},
limits AS (
    SELECT job_name, column_name, if(arguments[1] = 'max', 4000, try_cast(arguments[1] AS INT)) AS max_length
    FROM readable JOIN sheet_columns USING (sheet_name)
    WHERE type_name IN ('varchar', 'nvarchar', 'char') AND max_length IS NOT NULL
)
SELECT job_name, column_name, max_length, CAST(max(length(raw)) AS INT) AS longest,
       count(*) FILTER (length(raw) > max_length) AS too_long
FROM limits LEFT JOIN cells USING (job_name, column_name)
GROUP BY job_name, column_name, max_length
