SELECT nullif(CAST(COLUMNS(*) AS VARCHAR), '') FROM subscribers
