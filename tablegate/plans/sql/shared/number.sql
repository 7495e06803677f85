CASE WHEN regexp_full_match($1, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') THEN trim($1, ' ') END
