-- uses: named_entries
SELECT customer, count(DISTINCT (branch, source)) AS n_feeds, count(DISTINCT branch) AS n_branches,
       string_agg(DISTINCT source, ',' ORDER BY source) AS sources, count(*) AS n_purchases,
       coalesce(sum(gross_amount), 0)::DOUBLE AS gross_total, min(payout_date) AS first_date,
       first(branch ORDER BY payout_date, row_id) AS first_branch,
       first(source ORDER BY payout_date, row_id) AS first_source
FROM named_entries WHERE entry_type = 'Purchase' GROUP BY customer HAVING n_feeds > 1
