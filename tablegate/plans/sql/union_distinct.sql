SELECT * FROM subscribers
UNION
SELECT * FROM account_holders
