SELECT batch_day, count(*) FILTER (received_at < '2025-03-01') AS first_rows, count(*) AS final_rows,
       CASE WHEN first_rows = 0 THEN 'added' WHEN first_rows = final_rows THEN 'kept' ELSE 'backdated' END AS action,
       sum(rpt) AS rpt_total
FROM (SELECT *, {{date coalesce(batch_date, '2025-01-01')}} AS batch_day, {{amount amt_rpt}} AS rpt FROM ledger_entries)
GROUP BY batch_day
