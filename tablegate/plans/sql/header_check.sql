WITH {{feeds}},
positions AS (
    SELECT *, unnest(range(greatest(len(header_names), width))) AS place FROM deliveries WHERE enabled AND usable
)
SELECT job_name, file_path, CAST(place AS INT) AS column_no,
       header_names[place + 1] AS found_name, sheet_names[place + 1] AS expected_name
FROM positions
WHERE NOT coalesce(found_name = expected_name, false)
