-- uses: typed_history
SELECT * FROM (
  SELECT row_id,
         unnest([if(raw_date IS NULL, 'missing_date', NULL),
                 if(raw_date IS NOT NULL AND payout_date IS NULL, 'bad_date', NULL),
                 if(entry_type IN ('Purchase', 'Refund', 'Fee'), NULL, 'unknown_type'),
                 if(gross_amount IS NULL OR fee_amount IS NULL OR net_amount IS NULL,
                    'missing_amount', NULL),
                 if(gross_amount::DECIMAL(20, 4) + fee_amount != net_amount, 'unbalanced', NULL),
                 if(entry_type = 'Fee' AND gross_amount != 0, 'fee_with_gross', NULL)]) AS problem,
         branch, source
  FROM typed_history)
WHERE problem IS NOT NULL
