CASE WHEN regexp_full_match($1, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND NOT starts_with($1, '0000')
     THEN try_strptime($1, '%Y-%m-%d %H:%M:%S') END
