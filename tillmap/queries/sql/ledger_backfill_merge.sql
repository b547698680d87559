-- uses: dated_entries, cleaned_exports
SELECT branch, source, drop_no,
       CASE WHEN drop_no IS NULL THEN 'kept'
            WHEN bool_or(drop_no IS NULL) OVER payment THEN 'replaced'
            ELSE 'inserted' END AS outcome,
       payout_date, entry_type, description, customer_name, COLUMNS('_amount$')::DOUBLE
FROM (FROM dated_entries UNION ALL BY NAME FROM cleaned_exports WHERE payout_date IS NOT NULL)
WINDOW payment AS (PARTITION BY branch, source, payout_date, entry_type, description, customer_name,
                                gross_amount, if(entry_type = 'Fee', net_amount, NULL))
QUALIFY drop_no IS NOT DISTINCT FROM max(drop_no) OVER payment
