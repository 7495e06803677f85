SELECT 'amt_rpt' AS column_name, count(amt_rpt) AS non_null,
       count(*) FILTER (NOT regexp_matches(amt_rpt, '[0-9.]')) AS non_numeric
FROM ledger_entries
UNION ALL
SELECT 'amt_org', count(amt_org), count(*) FILTER (NOT regexp_matches(amt_org, '[0-9.]')) FROM ledger_entries
