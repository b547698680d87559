-- uses: ledger_calendar
SELECT branch, source, min(payout_date) AS gap_start, max(payout_date) AS gap_end,
       count(*)::INT AS n_days
FROM (SELECT *, sum(n_entries) OVER (PARTITION BY branch, source ORDER BY payout_date)
                  AS entries_so_far
      FROM ledger_calendar)
WHERE n_entries = 0
GROUP BY branch, source, entries_so_far
HAVING count(*) >= 3
