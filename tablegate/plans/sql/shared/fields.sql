-- The fields of a line, split at field_delimiter and unquoted. Empty ones are null.
list_transform(
    regexp_extract_all(
        field_delimiter || $1,
        '[' || field_delimiter || ']("(?:[^"]|"")*"?|[^' || field_delimiter || ']*)', 1),
    lambda token: nullif(
        CASE WHEN starts_with(token, '"')
             THEN replace(regexp_extract(token, '^"((?:[^"]|"")*)', 1), '""', '"')
             ELSE token END, ''))
