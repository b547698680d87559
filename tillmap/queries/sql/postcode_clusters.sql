-- uses: counted_customers
WITH RECURSIVE listed AS (
  SELECT DISTINCT pcode AS postcode, locality FROM postcodes
  WHERE state = 'NSW' AND pcode IS NOT NULL
), reached AS (
  SELECT postcode AS start, postcode FROM listed
  UNION
  SELECT start, b.postcode
  FROM reached JOIN listed a USING (postcode) JOIN listed b USING (locality)
), members AS (SELECT postcode, min(start) AS cluster_id FROM reached GROUP BY postcode)
SELECT postcode, cluster_id, n_postcodes, n_localities, n_customers
FROM members
JOIN (SELECT cluster_id, count(DISTINCT postcode) AS n_postcodes,
             count(DISTINCT locality) AS n_localities
      FROM members JOIN listed USING (postcode) GROUP BY ALL) USING (cluster_id)
JOIN (SELECT cluster_id, count(brand) AS n_customers
      FROM members LEFT JOIN counted_customers USING (postcode) GROUP BY ALL) USING (cluster_id)
