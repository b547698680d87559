-- uses: named_entries
SELECT branch, row_number() OVER (PARTITION BY branch ORDER BY exact DESC, customer)::INT AS place,
       customer, exact::DOUBLE AS spend, n_purchases, n_refunds, last_date
FROM (SELECT branch, customer, coalesce(sum(gross_amount), 0) AS exact,
             count(*) FILTER (entry_type = 'Purchase') AS n_purchases,
             count(*) FILTER (entry_type = 'Refund') AS n_refunds, max(payout_date) AS last_date
      FROM named_entries WHERE entry_type IN ('Purchase', 'Refund') GROUP BY ALL)
QUALIFY place <= 20
