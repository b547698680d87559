WITH cells AS (
  SELECT branch, source, NULL::INT AS drop_no, row_id, payout_date AS raw FROM ledger_history
  UNION ALL SELECT branch, 'eBay', drop_no, row_id, payout_date FROM ebay_transactions
  UNION ALL SELECT branch, 'PayPal', drop_no, row_id, txn_date FROM paypal_transactions
  UNION ALL SELECT branch, 'Shopify', drop_no, row_id, payout_date FROM shopify_transactions
), read AS (
  SELECT dense_rank() OVER (ORDER BY branch, source, drop_no) AS file, *,
         [try_strptime(regexp_extract(raw, '^(\d{4}-\d\d-\d\d)([ T]|$)', 1), '%Y-%m-%d'),
          try_strptime(regexp_extract(raw, '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y'),
          try_strptime(regexp_extract(raw, '^\d\d?/\d\d?/\d{4}$'), '%d/%m/%Y'),
          try_strptime(regexp_extract(raw, '^\d\d?-[A-Za-z]{3}-\d\d$'), '%d-%b-%y')]::DATE[] AS days
  FROM cells
), tallies AS (
  SELECT file, choice, count(days[choice]) AS n FROM read, range(1, 5) t(choice) GROUP BY ALL
), leaders AS (
  SELECT file, list(choice ORDER BY choice) AS tied, min(choice) AS best
  FROM (FROM tallies WHERE n > 0 QUALIFY n = max(n) OVER (PARTITION BY file))
  GROUP BY file
)
SELECT branch, source, drop_no,
       ['yyyy-MM-dd', 'M/d/yyyy', 'd/M/yyyy', 'd-MMM-yy'][min(best)] AS date_format,
       count(days[best]) AS n_read,
       count(*) FILTER (days[best] IS NULL AND list_count(days) > 0) AS n_other,
       count(*) FILTER (raw != '--' AND list_count(days) = 0) AS n_unreadable,
       coalesce(bool_or(list_bool_or([days[rival] != days[best] FOR rival IN tied])), false)
         AS ambiguous,
       min(days[best]) AS first_date, max(days[best]) AS last_date
FROM read LEFT JOIN leaders USING (file)
GROUP BY branch, source, drop_no
