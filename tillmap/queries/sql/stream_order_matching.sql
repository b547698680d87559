SELECT t.row_id, o.row_id AS order_row_id, t.branch, drop_no, t.order_name, billing_name
FROM shopify_transactions t
LEFT JOIN (FROM shopify_orders WHERE total IS NOT NULL) o
  ON t.branch = o.branch AND t.order_name IS NOT DISTINCT FROM o.order_name
