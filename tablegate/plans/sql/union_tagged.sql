SELECT *, 'SUBSCRIBERS' AS source_table FROM subscribers
UNION ALL
SELECT *, 'ACCOUNT_HOLDERS' FROM account_holders
