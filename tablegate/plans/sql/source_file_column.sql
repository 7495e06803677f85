WITH {{feeds}}
SELECT split_part(file_path, '/', -1) AS source_file, {{integer fields[1]}} AS row_index, fields[2] AS user_id,
       {{date trim(fields[8], ' ')}} AS date_of_birth, fields[9] AS job_title
FROM landed
WHERE job_name = 'PEOPLE' AND row_index IS NOT NULL
