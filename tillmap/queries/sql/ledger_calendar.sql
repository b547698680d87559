-- Every day from a feed's first entry to its last, with that day's totals.
-- uses: dated_entries
SELECT branch, source, payout_date, count(row_id) AS n_entries,
       coalesce(sum(gross_amount), 0) AS gross_total, coalesce(sum(fee_amount), 0) AS fee_total,
       coalesce(sum(net_amount), 0) AS net_total
FROM (SELECT branch, source,
             unnest(generate_series(min(payout_date), max(payout_date), INTERVAL 1 DAY))::DATE
               AS payout_date
      FROM dated_entries GROUP BY branch, source)
LEFT JOIN dated_entries USING (branch, source, payout_date)
GROUP BY ALL
