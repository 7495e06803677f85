WITH {{feeds}},
reloaded AS (SELECT job_name FROM outcomes WHERE enabled AND passed),
published AS (
    SELECT 'SUBSCRIBERS' AS job_name, row_index, customer_id AS record_id, email, subscription_date AS record_date
    FROM subscribers
    UNION ALL SELECT 'ACCOUNT_HOLDERS', row_index, customer_id, email, subscription_date FROM account_holders
    UNION ALL SELECT 'PEOPLE', row_index, user_id, email, date_of_birth FROM people
),
incoming AS (
    SELECT job_name, {{integer fields[1]}}, fields[2], fields[10], {{date trim(fields[11], ' ')}}
    FROM landed WHERE job_name IN ('SUBSCRIBERS', 'ACCOUNT_HOLDERS')
    UNION ALL
    SELECT job_name, {{integer fields[1]}}, fields[2], fields[6], {{date trim(fields[8], ' ')}}
    FROM landed WHERE job_name = 'PEOPLE'
)
SELECT job_name, 'Failed' AS status, * EXCLUDE (job_name) FROM published ANTI JOIN reloaded USING (job_name)
UNION ALL
SELECT job_name, 'Successful', * EXCLUDE (job_name) FROM incoming SEMI JOIN reloaded USING (job_name)
