SELECT CAST(sent_at AS DATE) AS sent_day, count(*) AS entries,
       count(*) FILTER (received_at > sent_at + INTERVAL 24 HOURS) AS late_entries,
       count(*) - count(rpt) AS bad_amounts, sum(rpt) AS rpt_total
FROM (SELECT *, {{amount amt_rpt}} AS rpt FROM ledger_entries WHERE sent_at IS NOT NULL)
GROUP BY sent_day
