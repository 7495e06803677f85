SELECT row_index AS subscriber_no, customer_id, email, phone_1 AS phone,
       CAST(year(subscription_date) AS INT) AS subscription_year, CAST(length(company) AS INT) AS company_length,
       'SUBSCRIBERS' AS source_table
FROM subscribers
WHERE country = 'Velmarra' AND email IS NOT NULL AND phone_2 IS NULL
