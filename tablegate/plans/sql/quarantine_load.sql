WITH {{feeds}}
SELECT if(is_clean, 'published', 'quarantine') AS destination,
       fields[1] AS coa, {{amount fields[2]}} AS amt_rpt, fields[3] AS description, {{amount fields[4]}} AS amt_org,
       coalesce(bad_columns, []) AS bad_columns, wrong_field_count, if(is_clean, NULL, line_text) AS raw_line
FROM judged SEMI JOIN readable USING (job_name)
WHERE job_name = 'JOURNAL'
