-- uses: customer_density
SELECT suburb, count(postcode) AS n_postcodes, sum(portion) AS customers
FROM (SELECT *, postcode_count / count(*) OVER (PARTITION BY postcode) AS portion
      FROM (SELECT DISTINCT suburb, postcode, postcode_count FROM customer_density
            WHERE suburb IS NOT NULL))
GROUP BY suburb
