SELECT entry_id, batch_date IS NULL AS is_default, parsed IS NOT NULL AS is_valid,
       replace(CAST(parsed AS VARCHAR), '-', '') AS batch_stamp
FROM (SELECT *, {{date coalesce(batch_date, '2025-01-01')}} AS parsed FROM ledger_entries)
