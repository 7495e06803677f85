WITH {{feeds}},
messages AS (
    SELECT job_name, column_no AS place,
           'Invalid ' || column_name || ' values ('
               || if(kind IN ('date', 'datetime'), 'not in ''%Y-%m-%d'' format', 'containing only non-numeric characters')
               || '). Total count: ' || count(*) AS message
    FROM checked_cells WHERE is_blank OR is_invalid GROUP BY job_name, column_no, column_name, kind
    UNION ALL
    SELECT job_name, width, 'Wrong field count. Total count: ' || count(*)
    FROM judged WHERE wrong_field_count GROUP BY job_name, width
    UNION ALL
    SELECT job_name, 0, 'DDL Decimal/Int/Date Data Type Structure Checks Passed.' FROM outcomes WHERE passed
)
SELECT job_name, 'DQ000001' AS dq_id, if(passed, records, -1) AS count_records,
       CAST(row_number() OVER (PARTITION BY job_name ORDER BY place) - 1 AS INT) AS message_no,
       message, {{status passed}} AS status
FROM messages JOIN outcomes USING (job_name) SEMI JOIN readable USING (job_name)
