-- The distinct table names in each enabled rule's ref_table.
listed AS (
    SELECT DISTINCT dqc_id, batch_name, trim(name, ' ') AS table_name
    FROM (SELECT *, unnest(string_split(trim(ref_table, '[]'), ',')) AS name FROM quality_rules WHERE run = 1)
    WHERE trim(name, ' ') <> ''
)
