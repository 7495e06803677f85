SELECT entry_id, nullif(coa, '') AS coa, nullif(amt_rpt, '') AS amt_rpt, nullif(description, '') AS description,
       nullif(amt_org, '') AS amt_org, nullif(batch_date, '') AS batch_date
FROM ledger_entries
