-- uses: dated_entries
WITH refunds AS (
  SELECT *, sum(coalesce(gross_amount, 0))
            OVER (PARTITION BY branch, source, description ORDER BY payout_date, row_id) AS so_far
  FROM dated_entries WHERE entry_type = 'Refund'
)
SELECT r.row_id AS refund_row_id, r.branch, r.source, r.description, r.payout_date AS refund_date,
       p.row_id AS purchase_row_id, p.gross_amount::DOUBLE AS purchase_gross,
       (r.payout_date - p.payout_date)::INT AS days_to_refund,
       if(r.description != '--', so_far, NULL)::DOUBLE AS refunded_so_far
FROM refunds r
LEFT JOIN (FROM dated_entries WHERE entry_type = 'Purchase' AND description != '--') p
  ON p.branch = r.branch AND p.source = r.source AND p.description = r.description
 AND p.payout_date <= r.payout_date
QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY p.payout_date DESC, p.row_id) = 1
