SELECT export_id, file_path,
       CASE regexp_extract(coalesce(json_text, ''), '\S')
           WHEN '' THEN 'empty' WHEN '[' THEN 'malformed array' ELSE 'not an array' END AS problem
FROM json_exports
WHERE json_type(if(json_valid(json_text), json_text, 'null')) <> 'ARRAY'
