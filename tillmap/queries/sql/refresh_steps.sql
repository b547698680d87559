-- Each configured feed's refreshes, one after the other, with the mark before and after.
-- uses: export_rows, dated_entries
WITH RECURSIVE drops AS (
  SELECT drop_no, row_number() OVER (ORDER BY drop_no) AS step
  FROM (SELECT DISTINCT drop_no FROM export_rows)
), steps AS (
  SELECT branch, source, 0::BIGINT AS step, NULL::INT AS drop_no, NULL::VARCHAR AS reason,
         NULL::DATE AS mark_before, max(payout_date) AS mark_after
  FROM feeds LEFT JOIN dated_entries USING (branch, source)
  GROUP BY branch, source
  UNION ALL
  SELECT branch, source, step, drop_no, reason, mark,
         if(reason IS NULL, greatest(mark, latest), mark)
  FROM (
    SELECT s.branch, s.source, d.step, d.drop_no, s.mark_after AS mark, max(payout_date) AS latest,
           CASE WHEN bool_or(no_orders) THEN 'no_orders'
                WHEN bool_or(bad_date) THEN 'bad_date'
                WHEN bool_or((bad_gross OR bad_net)
                             AND (s.mark_after IS NULL OR payout_date > s.mark_after))
                THEN 'bad_amount' END AS reason
    FROM steps s
    JOIN drops d ON d.step = s.step + 1
    LEFT JOIN (FROM export_rows WHERE is_payment) e
      ON e.branch = s.branch AND e.source = s.source AND e.drop_no = d.drop_no
    GROUP BY s.branch, s.source, d.step, d.drop_no, s.mark_after)
)
SELECT * EXCLUDE (step) FROM steps WHERE step > 0
