-- uses: typed_history
SELECT * EXCLUDE (raw_date) FROM typed_history WHERE payout_date IS NOT NULL
