WITH identified AS (
    SELECT 'subscribers' AS table_name, customer_id AS record_id, to_json(subscribers) AS whole_row FROM subscribers
    UNION ALL SELECT 'account_holders', customer_id, to_json(account_holders) FROM account_holders
    UNION ALL SELECT 'people', user_id, to_json(people) FROM people
)
SELECT table_name, record_id, count(*) AS row_count, count(DISTINCT whole_row) AS versions
FROM identified
WHERE record_id IS NOT NULL
GROUP BY table_name, record_id
HAVING count(*) > 1
