-- uses: refreshed_payments
SELECT branch, source, payout_date, entry_type, description, min(drop_no) AS first_drop_no,
       min(mark_before) AS mark, (min(mark_before) - payout_date)::INT AS days_late,
       count(DISTINCT drop_no) AS n_drops
FROM refreshed_payments p
WHERE NOT is_new AND payout_date IS NOT NULL AND NOT EXISTS (
  FROM (FROM dated_entries UNION ALL BY NAME FROM refreshed_payments WHERE is_new) l
  WHERE l.branch = p.branch AND l.source = p.source AND l.payout_date = p.payout_date
    AND l.entry_type = p.entry_type AND l.description IS NOT DISTINCT FROM p.description)
GROUP BY branch, source, payout_date, entry_type, description
