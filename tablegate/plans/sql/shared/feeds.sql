-- Sheets, feeds, their files and records, and the verdicts on cells, records and feeds.
declarations AS (
    SELECT sheet_name, column_no, column_name,
           split_part(lower(replace(data_type, ' ', '')), '(', 1) AS type_name,
           string_split(regexp_extract(lower(replace(data_type, ' ', '')), '[(](.*)[)]', 1), ',') AS arguments
    FROM schema_sheets
),
sheet_columns AS (
    SELECT *,
           CASE WHEN type_name IN ('varchar', 'nvarchar', 'char', 'money') THEN 'text'
                WHEN type_name IN ('int', 'smallint', 'tinyint') THEN 'int'
                WHEN type_name IN ('decimal', 'numeric') THEN 'decimal'
                WHEN type_name IN ('float', 'double') THEN 'double'
                WHEN type_name IN ('bigint', 'date', 'datetime', 'bit') THEN type_name END AS kind,
           coalesce(try_cast(arguments[1] AS INT), 10) AS digits,
           coalesce(try_cast(arguments[2] AS INT), 0) AS places
    FROM declarations
),
sheets AS (
    SELECT sheet_name, list(column_name ORDER BY column_no) AS sheet_names, CAST(count(*) AS INT) AS width,
           bool_and(kind IS NOT NULL AND (kind <> 'decimal' OR digits <= 38))
               AND count(DISTINCT lower(column_name)) = count(*) AS usable
    FROM sheet_columns
    GROUP BY sheet_name
),
feeds AS (
    SELECT feed_manifest.*, sheet_name, sheet_names, width,
           coalesce(usable, false) AS usable, coalesce(flag = 1, false) AS enabled
    FROM feed_manifest LEFT JOIN sheets ON sheet_name = file_name
),
deliveries AS (
    SELECT feeds.*, file_id, file_path, arrived_at,
           coalesce({{fields regexp_replace(header_line, '^' || chr(65279), '')}}, []) AS header_names,
           header_names IS NOT DISTINCT FROM sheet_names AS header_ok
    FROM feeds JOIN feed_files ON regexp_full_match(
        file_path,
        regexp_escape(source_directory || '/' || file_name) || '[^/]*' || regexp_escape('.' || file_type))
),
landed AS (
    SELECT job_name, sheet_name, width, enabled, usable, file_id, file_path, arrived_at, header_ok, line_no, line_text,
           {{fields line_text}} AS fields
    FROM deliveries JOIN feed_lines USING (file_id)
    WHERE trim(line_text, ' ') <> ''
),
cells AS (
    SELECT job_name, file_id, file_path, line_no, column_no, column_name, kind, digits, places,
           fields[column_no + 1] AS raw
    FROM landed JOIN sheet_columns USING (sheet_name)
),
checked_cells AS (
    SELECT *, coalesce(trim(raw, ' '), '') = '' AS is_blank,
           NOT is_blank AND NOT coalesce(CASE kind
               WHEN 'int' THEN {{integer raw}} BETWEEN -2147483648 AND 2147483647
               WHEN 'bigint' THEN {{integer raw}} IS NOT NULL
               WHEN 'decimal' THEN abs(try_cast({{number raw}} AS DECIMAL(38, 12)))
                   < try_cast(repeat('9', digits - places) || '.' || repeat('9', places) || '5' AS DECIMAL(38, 12))
               WHEN 'double' THEN {{double raw}} IS NOT NULL
               WHEN 'date' THEN {{date trim(raw, ' ')}} IS NOT NULL
               WHEN 'datetime' THEN {{datetime trim(raw, ' ')}} IS NOT NULL
               WHEN 'bit' THEN {{bit raw}} IS NOT NULL END, false) AS is_invalid
    FROM cells
    WHERE kind <> 'text'
),
record_defects AS (
    SELECT job_name, file_id, line_no, bool_or(is_invalid) AS has_invalid,
           list(column_name ORDER BY column_no) AS bad_columns
    FROM checked_cells
    WHERE is_blank OR is_invalid
    GROUP BY ALL
),
judged AS (
    SELECT *, len(fields) <> width AS wrong_field_count,
           wrong_field_count OR coalesce(has_invalid, false) AS is_malformed,
           NOT wrong_field_count AND bad_columns IS NULL AS is_clean
    FROM landed LEFT JOIN record_defects USING (job_name, file_id, line_no)
),
well_headed AS (
    SELECT job_name FROM deliveries WHERE usable GROUP BY job_name HAVING bool_and(header_ok)
),
readable AS (
    SELECT * FROM feeds SEMI JOIN well_headed USING (job_name) WHERE enabled
),
outcomes AS (
    SELECT feeds.*, coalesce(total, 0) AS records,
           job_name IN (SELECT job_name FROM well_headed) AND coalesce(all_clean, true) AS passed
    FROM feeds
    LEFT JOIN (SELECT job_name, count(*) AS total, bool_and(is_clean) AS all_clean FROM judged GROUP BY job_name)
        USING (job_name)
)
