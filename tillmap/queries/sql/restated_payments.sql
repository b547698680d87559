-- uses: cleaned_exports
WITH nets AS (
  SELECT branch, source, payout_date, entry_type, description, drop_no,
         sum(DISTINCT net_amount) AS net
  FROM cleaned_exports
  WHERE entry_type != 'Fee' AND net_amount IS NOT NULL
  GROUP BY ALL
)
SELECT branch, source, payout_date, entry_type, description, later.drop_no,
       max(earlier.drop_no) AS previous_drop_no,
       arg_max(earlier.net, earlier.drop_no)::DOUBLE AS previous_net,
       later.net::DOUBLE AS net_amount,
       (later.net - arg_max(earlier.net, earlier.drop_no))::DOUBLE AS net_change
FROM nets later JOIN nets earlier USING (branch, source, payout_date, entry_type, description)
WHERE earlier.drop_no < later.drop_no
GROUP BY branch, source, payout_date, entry_type, description, later.drop_no, later.net
HAVING net_change != 0
