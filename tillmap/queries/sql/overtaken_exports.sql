-- uses: refreshed_payments
SELECT branch, source, drop_no, reason, mark, count(*) AS n_payments,
       min(payout_date) AS first_date, max(payout_date) AS last_date
FROM (SELECT *, max(mark_after) OVER (PARTITION BY branch, source) AS mark FROM refresh_steps)
JOIN export_rows p USING (branch, source, drop_no)
WHERE reason IS NOT NULL AND is_payment
  AND payout_date <= mark AND coalesce(payout_date > mark_before, true) AND NOT EXISTS (
  FROM (FROM dated_entries UNION ALL BY NAME FROM refreshed_payments WHERE is_new) l
  WHERE l.branch = p.branch AND l.source = p.source AND l.payout_date = p.payout_date
    AND l.entry_type = p.entry_type AND l.description IS NOT DISTINCT FROM p.description)
GROUP BY ALL
