nullif(nullif(try_cast({{number $1}} AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)
