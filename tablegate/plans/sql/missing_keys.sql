SELECT customer_id, count(*) AS subscriber_rows
FROM subscribers ANTI JOIN account_holders USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
