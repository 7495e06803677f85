CASE WHEN lower(trim($1, ' ')) IN ('1', 'true') THEN true WHEN lower(trim($1, ' ')) IN ('0', 'false') THEN false END
