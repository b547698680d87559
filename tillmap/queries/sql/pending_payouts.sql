-- uses: export_rows
WITH orders AS (
  FROM export_rows WHERE source = 'eBay' AND raw_type = 'Order' AND description != '--'
), pending AS (
  SELECT branch, description, min(drop_no) AS pending_drop_no
  FROM orders WHERE raw_date = '--' GROUP BY ALL
)
SELECT p.branch, p.description AS order_number, pending_drop_no,
       if(o.drop_no IS NULL, 'pending', 'paid') AS status, o.drop_no AS paid_drop_no, o.payout_date
FROM pending p
LEFT JOIN orders o ON o.branch = p.branch AND o.description = p.description
                  AND o.drop_no > pending_drop_no AND o.payout_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.branch, p.description
                           ORDER BY o.drop_no, o.payout_date) = 1
