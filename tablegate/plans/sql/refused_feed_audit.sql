WITH {{feeds}},
places AS (
    SELECT job_name, file_id, file_path, header_names, sheet_names, width,
           unnest(range(greatest(len(header_names), width))) AS place
    FROM deliveries WHERE enabled AND usable
),
refusals AS (
    SELECT job_name, source_directory || '/' || file_name || '*.' || file_type AS path,
           if(usable, 'No files found', 'No usable schema sheet') AS message
    FROM feeds WHERE enabled AND (NOT usable OR job_name NOT IN (SELECT job_name FROM deliveries))
    UNION ALL
    SELECT job_name, file_path, 'Mismatched columns: [' || string_agg(
               '{''Position'': ' || place
               || ', ''CSV Header'': ' || coalesce('''' || header_names[place + 1] || '''', 'None')
               || ', ''Schema Header'': ' || coalesce('''' || nullif(sheet_names[place + 1], '') || '''', 'None') || '}',
               ', ' ORDER BY place) || ']'
    FROM places WHERE header_names[place + 1] IS DISTINCT FROM sheet_names[place + 1] OR place >= width
    GROUP BY job_name, file_id, file_path
)
SELECT job_name, path, 'DQ000001' AS dq_id, CAST(-1 AS BIGINT) AS count_records, message, 'Failed' AS status
FROM refusals
