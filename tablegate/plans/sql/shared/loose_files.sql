-- Every file and record, read as pipe-delimited whether or not a feed takes it.
loose_files AS (
    SELECT file_id, file_path, '|' AS field_delimiter,
           coalesce({{fields regexp_replace(header_line, '^' || chr(65279), '')}}, []) AS header_names
    FROM feed_files
),
loose_records AS (
    SELECT file_path, header_names, {{fields line_text}} AS fields
    FROM loose_files JOIN feed_lines USING (file_id)
    WHERE trim(line_text, ' ') <> ''
)
