{{integer fields[1]}} AS row_index, fields[2] AS customer_id, fields[3] AS first_name, fields[4] AS last_name,
fields[5] AS company, fields[6] AS city, fields[7] AS country, fields[8] AS phone_1, fields[9] AS phone_2,
fields[10] AS email, {{date trim(fields[11], ' ')}} AS subscription_date, fields[12] AS website
