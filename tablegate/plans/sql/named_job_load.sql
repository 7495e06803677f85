WITH {{feeds}},
bad AS (
    SELECT job_name, count(*) AS bad_values FROM checked_cells
    WHERE kind = 'decimal' AND (is_blank OR is_invalid)
    GROUP BY job_name
),
named AS (
    SELECT *, usable AND job_name IN (SELECT job_name FROM deliveries) AS was_read
    FROM outcomes LEFT JOIN bad USING (job_name)
    WHERE job_name IN ('Resellers', 'ACCOUNT_HOLDERS', 'JOURNAL', 'ACCRUALS', 'LAPSED')
)
SELECT job_name, source_directory AS path, if(was_read, records, 0) AS count_records,
       if(was_read, coalesce(bad_values, 0), 0) AS bad_decimals,
       {{status was_read AND bad_values IS NULL}} AS status,
       if(status = 'Successful', records, NULL) AS published_rows
FROM named
