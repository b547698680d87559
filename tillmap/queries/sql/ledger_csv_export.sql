-- uses: dated_entries
SELECT branch || '_' || source || '_Transactions.csv' AS file_name,
       row_number() OVER (PARTITION BY branch, source ORDER BY payout_date, row_id) AS record_no,
       payout_date, nullif(entry_type, '') AS entry_type, nullif(description, '') AS description,
       nullif(customer_name, '') AS customer_name, COLUMNS('_amount$')::DOUBLE
FROM dated_entries
