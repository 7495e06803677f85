SELECT 'subscribers' AS table_name, (SELECT CAST(count(*) AS INT) FROM (DESCRIBE subscribers)) AS column_count,
       count(*) AS row_count
FROM subscribers
UNION ALL
SELECT 'account_holders', (SELECT CAST(count(*) AS INT) FROM (DESCRIBE account_holders)), count(*) FROM account_holders
UNION ALL
SELECT 'people', (SELECT CAST(count(*) AS INT) FROM (DESCRIBE people)), count(*) FROM people
