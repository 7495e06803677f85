WITH {{feeds}}
SELECT job_name, sheet_columns.column_name, count(line_no) AS records,
       count(*) FILTER (is_blank) AS blank_count, count(*) FILTER (is_invalid) AS invalid_count,
       blank_count + invalid_count > 0 AS failed
FROM readable JOIN sheet_columns USING (sheet_name) LEFT JOIN checked_cells USING (job_name, column_no)
WHERE sheet_columns.kind IN ('date', 'datetime')
GROUP BY job_name, sheet_columns.column_name
