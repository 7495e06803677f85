WITH {{loose_files}},
patterns AS (
    SELECT path_pattern, replace(replace(replace(path_pattern, '.', '[.]'), '*', '[^/]*'), '?', '[^/]') AS expression
    FROM (VALUES ('/landing/hr/people/people_*.csv'), ('/landing/crm/subscribers/subscribers_00?.csv'),
                 ('/landing/finance/*/payouts*.csv'), ('/landing/adhoc/part*.csv')) listed(path_pattern)
),
matched AS (
    SELECT path_pattern, expression, count(file_id) AS files,
           arg_min(header_names, file_path) FILTER (len(header_names) > 0) AS names
    FROM patterns LEFT JOIN loose_files ON regexp_full_match(file_path, expression)
    GROUP BY ALL
),
checks AS (
    SELECT *, list_position(list_transform(names, lambda name: lower(name)), needed) AS place
    FROM matched, (VALUES ('Total Record Count', NULL), ('Distinct Email', 'email'),
                          ('Sum of AMT_RPT', 'amt_rpt'), ('Sum of AMT_ORG', 'amt_org')) listed(check_name, needed)
),
results AS (
    SELECT path_pattern, check_name, files,
           CASE WHEN needed IS NULL THEN count(file_path) WHEN needed = 'email' THEN count(DISTINCT fields[place])
                ELSE fsum({{double fields[place]}}) END AS value,
           files = 0 OR needed IS NOT NULL AND (
               place IS NULL OR needed <> 'email' AND count(fields[place]) > count({{double fields[place]}})) AS is_error
    FROM checks LEFT JOIN loose_records ON regexp_full_match(file_path, expression)
    GROUP BY path_pattern, check_name, files, needed, place
)
SELECT path_pattern, check_name, files, if(is_error, NULL, value) AS value, is_error FROM results
