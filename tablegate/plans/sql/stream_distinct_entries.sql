SELECT DISTINCT coa, amt_rpt, description, amt_org, batch_date, sent_at FROM ledger_entries
