WITH {{feeds}},
rebound AS (
    SELECT file_path, list_transform(sheet_names, lambda name: fields[list_position(header_names, name)]) AS texts
    FROM landed JOIN deliveries USING (job_name, file_id, file_path)
    WHERE job_name = 'PROSPECTS'
)
SELECT file_path, texts[1] AS row_index, texts[2] AS customer_id, texts[3] AS first_name, texts[4] AS last_name,
       texts[5] AS company, texts[6] AS city, texts[7] AS country, texts[8] AS phone_1, texts[9] AS phone_2,
       texts[10] AS email, texts[11] AS subscription_date, texts[12] AS website
FROM rebound
