WITH {{feeds}},
winners AS (
    SELECT {{customer}}
    FROM judged SEMI JOIN readable USING (job_name)
    WHERE job_name = 'SUBSCRIBERS' AND is_clean
    QUALIFY row_number() OVER (PARTITION BY row_index ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT * FROM subscribers ANTI JOIN winners USING (row_index)
UNION ALL
SELECT * FROM winners
