-- uses: branded_report
SELECT postcode, franchise, votes, votes / sum(votes) OVER (PARTITION BY postcode) AS share,
       row_number() OVER (PARTITION BY postcode ORDER BY votes DESC, franchise)::INT AS place,
       row_number() OVER (ORDER BY postcode, votes DESC, franchise) AS sort_position
FROM (SELECT p_code AS postcode, brand AS franchise, count(*) AS votes
      FROM branded_report WHERE state = 'NSW' AND p_code IS NOT NULL GROUP BY ALL)
