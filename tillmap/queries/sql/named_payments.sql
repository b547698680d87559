-- The export rows that are payments, once per Shopify order that names them.
-- uses: export_rows
SELECT e.* REPLACE (coalesce(e.customer_name, o.billing_name) AS customer_name),
       o.row_id AS order_row_id
FROM export_rows e
LEFT JOIN (SELECT *, 'Shopify' AS source FROM shopify_orders WHERE total IS NOT NULL) o
  ON e.source = o.source AND e.branch = o.branch AND e.description IS NOT DISTINCT FROM o.order_name
WHERE is_payment
