WITH arrays AS (
    SELECT export_id, json_extract(if(json_valid(json_text), json_text, '[]'), '$[*]') AS elements FROM json_exports
),
elements AS (SELECT export_id, unnest(range(len(elements))) AS place, unnest(elements) AS element FROM arrays)
SELECT export_id, CAST(place AS INT) AS record_no,
       if(json_type(element, '$.name') = 'VARCHAR', json_extract_string(element, '$.name'), NULL) AS name,
       {{double json_extract_string(element, '$.age')}} AS age
FROM elements
WHERE json_type(element) = 'OBJECT'
