-- Every row of the three export tables, with its typed values and what is wrong with it.
WITH raw AS (
  SELECT 'eBay' AS source, row_id, branch, drop_no, payout_date AS raw_date, txn_type AS raw_type,
         order_number AS description, buyer_name AS customer_name,
         gross_transaction_amount AS raw_gross, net_amount AS raw_net,
         payout_date IS DISTINCT FROM '--'
           AND gross_transaction_amount IS DISTINCT FROM '--' AS is_payment,
         CASE WHEN regexp_full_match(payout_date, '\d\d?-[A-Za-z]{3}-\d\d')
              THEN try_strptime(payout_date, '%d-%b-%y') END::DATE AS payout_date,
         CASE txn_type WHEN 'Order' THEN 'Purchase' WHEN 'Refund' THEN 'Refund' ELSE 'Fee' END
           AS entry_type
  FROM ebay_transactions
  UNION ALL
  SELECT 'PayPal', row_id, branch, drop_no, txn_date, description, invoice_id, payer_name,
         gross, net, coalesce(description, '') NOT LIKE '%Withdraw money%',
         CASE WHEN regexp_full_match(txn_date, '\d\d?/\d\d?/\d{4}')
              THEN try_strptime(txn_date, '%d/%m/%Y') END::DATE,
         CASE description WHEN 'Sale' THEN 'Purchase' WHEN 'Refund' THEN 'Refund' ELSE 'Fee' END
  FROM paypal_transactions
  UNION ALL
  SELECT 'Shopify', row_id, branch, drop_no, payout_date, txn_type, order_name, NULL,
         amount, net, true,
         CASE WHEN regexp_matches(payout_date, '^\d{4}-\d\d-\d\d([ T]|$)')
              THEN try_strptime(payout_date[:10], '%Y-%m-%d')
              WHEN regexp_full_match(payout_date, '\d\d?/\d\d?/\d{4}')
              THEN try_strptime(payout_date, '%m/%d/%Y') END::DATE,
         CASE txn_type WHEN 'charge' THEN 'Purchase' WHEN 'refund' THEN 'Refund' ELSE 'Fee' END
  FROM shopify_transactions
), bare AS (
  SELECT *, if(entry_type = 'Fee', '0', trim(replace(raw_gross, ',', ''), ' ')) AS gross_text,
         trim(replace(raw_net, ',', ''), ' ') AS net_text
  FROM raw
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(gross_text, '[+-]?(\d+\.?\d*|\.\d+)')
              THEN TRY_CAST(gross_text AS DECIMAL(18, 4)) END AS gross_amount,
         CASE WHEN regexp_full_match(net_text, '[+-]?(\d+\.?\d*|\.\d+)')
              THEN TRY_CAST(net_text AS DECIMAL(18, 4)) END AS net_amount
  FROM bare
)
SELECT *, net_amount::DECIMAL(20, 4) - gross_amount AS fee_amount,
       is_payment AND raw_date IS NOT NULL AND payout_date IS NULL AS bad_date,
       is_payment AND gross_text IS NOT NULL AND gross_amount IS NULL AS bad_gross,
       is_payment AND net_text IS NOT NULL AND net_amount IS NULL AS bad_net,
       source = 'Shopify' AND branch NOT IN (SELECT branch FROM shopify_orders) AS no_orders
FROM typed
