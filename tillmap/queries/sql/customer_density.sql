-- uses: suburb_geography, stream_customer_counts
SELECT g.*, coalesce(postcode_count, 0) AS postcode_count
FROM suburb_geography g LEFT JOIN stream_customer_counts USING (postcode)
