-- uses: named_entries, branded_report
WITH names AS (
  SELECT lower(regexp_replace(trim(owner_name, ' '), ' +', ' ', 'g')) AS customer,
         list(brand) AS brands
  FROM branded_report WHERE is_first AND owner_id IS NOT NULL GROUP BY ALL
)
SELECT branch,
       CASE WHEN brands IS NULL THEN 'UNMATCHED' WHEN len(brands) > 1 THEN 'AMBIGUOUS'
            ELSE brands[1] END AS franchise,
       count(DISTINCT customer) AS n_customers, count(*) AS n_purchases,
       coalesce(sum(gross_amount), 0)::DOUBLE AS gross_total
FROM named_entries LEFT JOIN names USING (customer) WHERE entry_type = 'Purchase' GROUP BY ALL
