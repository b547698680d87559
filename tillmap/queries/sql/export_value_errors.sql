-- uses: export_rows
SELECT source, row_id, 'payout_date' AS field, branch, drop_no, raw_date AS raw_value
FROM export_rows WHERE bad_date
UNION ALL
SELECT source, row_id, 'gross_amount', branch, drop_no, raw_gross FROM export_rows WHERE bad_gross
UNION ALL
SELECT source, row_id, 'net_amount', branch, drop_no, raw_net FROM export_rows WHERE bad_net
