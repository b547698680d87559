-- uses: named_entries
WITH purchases AS (
  SELECT *, date_trunc('month', min(payout_date) OVER (PARTITION BY customer))::DATE AS cohort_month
  FROM named_entries WHERE entry_type = 'Purchase'
)
SELECT cohort_month, date_diff('month', cohort_month, payout_date)::INT AS months_since,
       cohort_size, count(DISTINCT customer) AS active_customers,
       active_customers / cohort_size AS retention,
       coalesce(sum(gross_amount), 0)::DOUBLE AS gross_total
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT customer) AS cohort_size FROM purchases GROUP BY ALL)
  USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
