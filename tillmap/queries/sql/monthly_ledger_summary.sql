-- uses: dated_entries
SELECT month_start, level, branch, source, n_entries, COLUMNS('_(gross|total)$')::DOUBLE,
       (-m.fee_total * 10000)::DOUBLE / nullif(m.purchase_gross * 10000, 0) AS fee_rate,
       (-m.refund_gross * 10000)::DOUBLE / nullif(m.purchase_gross * 10000, 0) AS refund_rate
FROM (
  SELECT date_trunc('month', payout_date)::DATE AS month_start,
         ['feed', 'branch', 'source', 'all'][grouping(branch, source) + 1] AS level,
         branch, source, count(*) AS n_entries,
         coalesce(sum(gross_amount) FILTER (entry_type = 'Purchase'), 0) AS purchase_gross,
         coalesce(sum(gross_amount) FILTER (entry_type = 'Refund'), 0) AS refund_gross,
         coalesce(sum(fee_amount), 0) AS fee_total, coalesce(sum(net_amount), 0) AS net_total
  FROM dated_entries GROUP BY month_start, CUBE (branch, source)) m
