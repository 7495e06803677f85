WITH {{feeds}},
incoming AS (SELECT {{customer}} FROM landed WHERE job_name = 'SUBSCRIBERS'),
differing AS (
    SELECT row_index FROM (SELECT * FROM subscribers EXCEPT SELECT * FROM incoming)
    UNION SELECT row_index FROM (SELECT * FROM incoming EXCEPT SELECT * FROM subscribers)
),
counted AS (
    SELECT row_index,
           (SELECT count(*) FROM subscribers WHERE subscribers.row_index = differing.row_index) AS old_rows,
           (SELECT count(*) FROM incoming WHERE incoming.row_index = differing.row_index) AS new_rows
    FROM differing
    WHERE row_index IS NOT NULL
)
SELECT row_index, CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change_type,
       old_rows, new_rows
FROM counted
