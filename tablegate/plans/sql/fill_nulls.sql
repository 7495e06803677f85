SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), '') FROM account_holders
