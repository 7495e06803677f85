SELECT batch_name, job_name, lower(job_name) AS table_name,
       source_directory || '/' || file_name || '*.' || file_type AS source_glob,
       regexp_replace(source_glob, '^/landing/', '/staging/') AS staging_glob,
       split_part(source_directory, '/', -1) AS source_folder, ends_with(source_glob, '.csv') AS is_csv,
       field_delimiter,
       (SELECT count(*) FROM quality_rules AS rules WHERE run = 1 AND rules.batch_name = feed_manifest.batch_name)
           AS enabled_rules
FROM feed_manifest
WHERE flag = 1
