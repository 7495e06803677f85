CASE WHEN $1 THEN 'Successful' ELSE 'Failed' END
