-- The payments of the accepted files, and whether the mark lets each through.
-- uses: named_payments, refresh_steps
SELECT p.*, mark_before, coalesce(mark_before IS NULL OR payout_date > mark_before, false) AS is_new
FROM named_payments p JOIN refresh_steps USING (branch, source, drop_no)
WHERE reason IS NULL
