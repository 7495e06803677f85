WITH {{feeds}}
SELECT * REPLACE (try_cast(row_index AS INT) AS row_index)
FROM (SELECT {{customer}} FROM landed WHERE job_name = 'Resellers')
