WITH {{feeds}}
SELECT file_path, try_cast({{integer fields[1]}} AS INT) AS tier, {{amount fields[2]}} AS rate,
       {{double fields[3]}} AS factor, fields[4] AS fee, {{integer fields[5]}} AS policy_no,
       {{datetime trim(fields[6], ' ')}} AS changed_at, {{date trim(fields[7], ' ')}} AS valid_from,
       {{bit fields[8]}} AS active, fields[9] AS zone, try_cast({{number fields[10]}} AS DECIMAL(10, 0)) AS units,
       fields[11] AS note
FROM landed
WHERE job_name = 'TARIFFS'
