-- uses: crosswalk, stream_customer_counts
WITH land AS (
  SELECT DISTINCT suburb_row_id AS id, postcode FROM crosswalk WHERE postcode IS NOT NULL
), counts AS (
  SELECT DISTINCT postcode, coalesce(postcode_count, 0) AS customers
  FROM land LEFT JOIN stream_customer_counts USING (postcode)
), around AS (
  SELECT own AS postcode, count(*) AS k, sum(customers)::BIGINT AS total
  FROM (SELECT DISTINCT a.postcode AS own, b.postcode
        FROM intersecting_features JOIN land a ON a.id = suburb_row_id JOIN land b ON b.id = row_id
        WHERE layer = 'suburb')
  JOIN counts USING (postcode)
  GROUP BY own
)
SELECT postcode, customers, k AS neighbourhood_size, total AS neighbourhood_customers,
       if(d > 0 AND k < n, (total - k * m) / (d * sqrt(k * (n - k) / (n - 1))), NULL) AS z_score,
       CASE WHEN z_score >= 1.96 THEN 'hot' WHEN z_score <= -1.96 THEN 'cold' ELSE 'neither' END
         AS label
FROM counts JOIN around USING (postcode),
     (SELECT count(*) AS n, avg(customers) AS m, stddev_pop(customers) AS d FROM counts)
