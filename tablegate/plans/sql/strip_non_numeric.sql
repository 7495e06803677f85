SELECT entry_id, regexp_replace(amt_rpt, '[^0-9.]', '', 'g') AS amt_rpt_cleaned,
       regexp_replace(amt_org, '[^0-9.]', '', 'g') AS amt_org_cleaned
FROM ledger_entries
