-- Every ledger row with a real date, or null, and amounts at four decimals.
SELECT row_id, branch, source, payout_date AS raw_date,
       CASE WHEN regexp_matches(payout_date, '^\d{4}-\d\d-\d\d([ T]|$)')
            THEN try_strptime(payout_date[:10], '%Y-%m-%d')
            WHEN regexp_full_match(payout_date, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(payout_date, '%m/%d/%Y') END::DATE AS payout_date,
       entry_type, description, customer_name,
       TRY_CAST(gross_amount::VARCHAR AS DECIMAL(18, 4)) AS gross_amount,
       TRY_CAST(fee_amount::VARCHAR AS DECIMAL(18, 4)) AS fee_amount,
       TRY_CAST(net_amount::VARCHAR AS DECIMAL(18, 4)) AS net_amount
FROM ledger_history
