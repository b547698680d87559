-- uses: dated_entries, postcode_territories
SELECT branch, coalesce(territory, 'Unmapped') AS territory,
       date_trunc('month', payout_date)::DATE AS month_start, count(*) AS n_entries,
       coalesce(sum(gross_amount), 0)::DOUBLE AS gross_total,
       coalesce(sum(net_amount), 0)::DOUBLE AS net_total
FROM dated_entries
LEFT JOIN (SELECT branch, order_name AS description, first(billing_zip ORDER BY row_id) AS postcode
           FROM shopify_orders WHERE total IS NOT NULL GROUP BY ALL) USING (branch, description)
LEFT JOIN postcode_territories USING (postcode)
WHERE source = 'Shopify' AND entry_type IN ('Purchase', 'Refund')
GROUP BY ALL
