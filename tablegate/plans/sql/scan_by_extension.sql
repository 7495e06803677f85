WITH {{loose_files}},
paths AS (
    SELECT unnest(['people.parquet', '/landing/adhoc/readings.csv', '/landing/crm/subscribers/subscribers.csv',
                   '/landing/crm/subscribers/subscribers_010.CSV', '/landing/pricing/premiums/premiums_001.txt']) AS path
),
sizes AS (
    SELECT file_path AS path, len(header_names) AS width,
           (SELECT count(*) FROM loose_records WHERE loose_records.file_path = loose_files.file_path) AS row_count
    FROM loose_files WHERE ends_with(file_path, '.csv')
    UNION ALL
    SELECT 'people.parquet', (SELECT count(*) FROM (DESCRIBE people)), count(*) FROM people
)
SELECT path,
       CASE WHEN ends_with(path, '.csv') THEN 'csv' WHEN ends_with(path, '.parquet') THEN 'parquet'
            ELSE 'unsupported' END AS file_format,
       CAST(width AS INT) AS column_count, row_count
FROM paths LEFT JOIN sizes USING (path)
