SELECT from_postcode, p_code AS to_postcode, count(*) AS n_moves,
       count(DISTINCT owner_id) AS n_owners
FROM (SELECT *, lag(p_code) OVER (PARTITION BY owner_id ORDER BY row_id) AS from_postcode
      FROM customer_report WHERE owner_id IS NOT NULL AND p_code IS NOT NULL)
WHERE from_postcode != p_code GROUP BY ALL
