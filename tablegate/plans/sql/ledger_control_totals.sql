SELECT coa, count(*) AS entries, sum(rpt) AS rpt_total, count(*) - count(rpt) AS rpt_bad,
       sum(org) AS org_total, count(*) - count(org) AS org_bad
FROM (SELECT coa, {{amount amt_rpt}} AS rpt, {{amount amt_org}} AS org FROM ledger_entries)
GROUP BY coa
