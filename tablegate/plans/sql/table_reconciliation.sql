WITH singles AS (
    SELECT CAST(COLUMNS(*) AS VARCHAR)
    FROM (SELECT 'ours' AS side, * FROM subscribers UNION SELECT 'theirs', * FROM account_holders)
    QUALIFY count(*) OVER (PARTITION BY side, row_index) = 1
),
cells AS (SELECT * FROM singles UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (side, row_index))))),
pairs AS (
    SELECT row_index, column_name, ours.content AS one, theirs.content AS other
    FROM cells AS ours JOIN cells AS theirs USING (row_index, column_name)
    WHERE ours.side = 'ours' AND theirs.side = 'theirs'
)
SELECT column_name, count(row_index) AS compared, count(row_index) FILTER (one IS NOT DISTINCT FROM other) AS equal_count,
       count(*) FILTER ((one IS NULL) <> (other IS NULL)) AS one_null, count(*) FILTER (one <> other) AS different
FROM (DESCRIBE subscribers) LEFT JOIN pairs USING (column_name)
WHERE column_name <> 'row_index'
GROUP BY column_name
