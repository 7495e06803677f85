SELECT entry_id, replace(amt_org, ',', '.') AS amt_text, {{amount amt_text}} AS amount
FROM ledger_entries
