WITH RECURSIVE customers AS (
    SELECT * FROM (SELECT * FROM subscribers UNION ALL SELECT * FROM account_holders) WHERE row_index IS NOT NULL
),
contacts AS (
    SELECT * FROM (
        SELECT row_index, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM customers
        UNION SELECT row_index, 'phone', regexp_replace(phone_1, '[^0-9]', '', 'g') FROM customers)
    WHERE contact <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20
),
links AS (
    SELECT DISTINCT one.row_index AS source, other.row_index AS target
    FROM contacts AS one JOIN contacts AS other USING (kind, contact)
),
reach AS (
    SELECT row_index, row_index AS reached FROM customers
    UNION
    SELECT row_index, target FROM reach JOIN links ON reached = source
)
SELECT row_index, min(reached) AS group_index, count(DISTINCT reached) AS group_size
FROM reach
GROUP BY row_index
