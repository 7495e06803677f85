SELECT entry_id, {{date batch_date}} AS iso_date, {{date turned}} AS day_first_date
FROM (
    SELECT *, if(contains(batch_date, '-'), NULL, array_to_string(list_reverse(string_split(batch_date, '/')), '-')) AS turned
    FROM ledger_entries)
