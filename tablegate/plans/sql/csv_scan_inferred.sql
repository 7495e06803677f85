WITH {{loose_files}},
positions AS (
    SELECT file_path, unnest(range(len(header_names))) AS place, unnest(header_names) AS column_name
    FROM loose_files
    WHERE regexp_full_match(file_path, '/landing/adhoc/[^/]*')
),
texts AS (SELECT positions.*, fields[place + 1] AS raw FROM positions LEFT JOIN loose_records USING (file_path))
SELECT file_path, CAST(place AS INT) AS column_no, column_name,
       CASE count(raw)
           WHEN 0 THEN 'string'
           WHEN count(try_cast({{integer raw}} AS INT)) THEN 'int'
           WHEN count({{integer raw}}) THEN 'bigint'
           WHEN count({{double raw}}) THEN 'double'
           WHEN count({{date trim(raw, ' ')}}) THEN 'date'
           WHEN count({{datetime trim(raw, ' ')}}) THEN 'timestamp'
           WHEN count(*) FILTER (lower(trim(raw, ' ')) IN ('true', 'false')) THEN 'boolean'
           ELSE 'string' END AS inferred_type,
       count(raw) AS non_null
FROM texts
GROUP BY file_path, place, column_name
