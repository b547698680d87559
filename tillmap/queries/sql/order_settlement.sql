-- uses: dated_entries
WITH orders AS (
  SELECT branch, order_name, trim(replace(arg_min(total, row_id), ',', ''), ' ') AS text,
         CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)')
              THEN TRY_CAST(text AS DECIMAL(18, 4)) END AS amount
  FROM shopify_orders WHERE total IS NOT NULL AND order_name IS NOT NULL GROUP BY branch, order_name
), payments AS (
  SELECT branch, description AS order_name, bool_or(entry_type = 'Purchase') AS bought,
         coalesce(sum(gross_amount) FILTER (entry_type = 'Purchase'), 0) AS paid,
         coalesce(sum(gross_amount) FILTER (entry_type = 'Refund'), 0) AS returned
  FROM dated_entries
  WHERE source = 'Shopify' AND entry_type IN ('Purchase', 'Refund') AND description IS NOT NULL
  GROUP BY ALL
)
SELECT branch, order_name, amount::DOUBLE AS order_total, coalesce(paid, 0)::DOUBLE AS charged,
       coalesce(returned, 0)::DOUBLE AS refunded,
       CASE WHEN text IS NULL THEN 'no_order' WHEN bought IS NOT TRUE THEN 'unpaid'
            WHEN amount IS NULL THEN 'bad_total' WHEN paid < amount THEN 'underpaid'
            WHEN paid > amount THEN 'overpaid' ELSE 'settled' END AS status
FROM orders FULL JOIN payments USING (branch, order_name)
