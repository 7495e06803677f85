WITH {{feeds}}
SELECT lower(job_name) AS table_name, column_no, column_name,
       CASE kind WHEN 'text' THEN 'string'
                 WHEN 'decimal' THEN 'decimal(' || digits || ',' || places || ')'
                 WHEN 'datetime' THEN 'timestamp_ntz'
                 WHEN 'bit' THEN 'boolean'
                 ELSE kind END AS data_type,
       records AS row_count
FROM outcomes JOIN sheet_columns USING (sheet_name)
WHERE enabled AND passed AND batch_name IN ('PRICING', 'MARKETING', 'WEEKLY_PARTNERS')
