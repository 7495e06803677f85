WITH taken AS (SELECT * FROM subscribers WHERE year(subscription_date) IN (1992, 1993, 1995, 2021))
SELECT count(*) AS cnt, (SELECT count(*) FROM taken) AS left_rows,
       count(*) FILTER (account_holders.row_index IS NULL) AS unmatched, {{status count(*) = 0}} AS status
FROM taken LEFT JOIN account_holders ON taken.row_index = account_holders.row_index
