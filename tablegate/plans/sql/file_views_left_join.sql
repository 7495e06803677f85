WITH {{loose_files}},
ids AS (SELECT file_path, {{integer fields[list_position(header_names, 'Id')]}} AS id FROM loose_records)
SELECT branches.id AS id_a, outlets.id AS id_b
FROM (SELECT id FROM ids WHERE file_path = '/landing/adhoc/branches.csv') AS branches
LEFT JOIN (SELECT id FROM ids WHERE file_path = '/landing/adhoc/outlets.csv') AS outlets ON branches.id = outlets.id
