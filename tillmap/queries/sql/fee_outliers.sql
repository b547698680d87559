-- uses: dated_entries
WITH rated AS (
  SELECT *, (-fee_amount::DECIMAL(28, 4) * 10000)::DOUBLE
            / (gross_amount::DECIMAL(28, 4) * 10000)::DOUBLE AS fee_rate
  FROM dated_entries WHERE entry_type = 'Purchase' AND fee_amount IS NOT NULL AND gross_amount >= 50
), medians AS (
  SELECT branch, source, list(fee_rate ORDER BY fee_rate)[(count(*) + 1) // 2] AS median_rate
  FROM rated GROUP BY branch, source
)
SELECT row_id, branch, source, payout_date, gross_amount::DOUBLE AS gross_amount,
       fee_amount::DOUBLE AS fee_amount, fee_rate, median_rate
FROM rated JOIN medians USING (branch, source)
WHERE median_rate > 0 AND fee_rate > 2 * median_rate
