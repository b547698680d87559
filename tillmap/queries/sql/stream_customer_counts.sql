-- uses: counted_customers
SELECT postcode, count(*) AS postcode_count FROM counted_customers GROUP BY ALL
