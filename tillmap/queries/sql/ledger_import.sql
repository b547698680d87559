-- uses: dated_entries
SELECT * EXCLUDE (gross_amount, fee_amount, net_amount), COLUMNS('_amount$')::DOUBLE
FROM dated_entries
