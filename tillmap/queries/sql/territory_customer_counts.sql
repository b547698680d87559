-- uses: counted_customers, postcode_territories
SELECT *, n_customers / sum(n_customers) OVER (PARTITION BY territory) AS share
FROM (SELECT coalesce(territory, 'Unmapped') AS territory, brand AS franchise,
             count(*) AS n_customers, count(DISTINCT postcode) AS n_postcodes
      FROM counted_customers LEFT JOIN postcode_territories USING (postcode) GROUP BY ALL)
