WITH {{feeds}},
reasons AS (
    SELECT job_name, file_id, line_no,
           string_agg(column_name || ': Invalid ' || CASE WHEN kind IN ('int', 'bigint') THEN 'integer'
                                                          WHEN kind IN ('decimal', 'double') THEN 'decimal'
                                                          WHEN kind IN ('date', 'datetime') THEN 'date'
                                                          ELSE 'bit' END, ', ' ORDER BY column_no) AS reason
    FROM checked_cells WHERE is_invalid GROUP BY ALL
)
SELECT job_name, if(wrong_field_count, 'Wrong field count', reason) AS error_details, count(*) AS total
FROM judged LEFT JOIN reasons USING (job_name, file_id, line_no) SEMI JOIN readable USING (job_name)
WHERE is_malformed
GROUP BY ALL
