-- uses: cleaned_exports
SELECT * EXCLUDE (order_row_id, gross_amount, fee_amount, net_amount), COLUMNS('_amount$')::DOUBLE
FROM cleaned_exports WHERE source = 'eBay'
