-- uses: customer_density, franchise_ranking
WITH links AS (SELECT DISTINCT lga, postcode, postcode_count FROM customer_density),
votes AS (
  SELECT lga, sum(if(franchise = 'BMW', votes, 0))::BIGINT AS bmw_votes,
         sum(if(franchise = 'KAWASAKI', votes, 0))::BIGINT AS kawasaki_votes,
         sum(if(franchise = 'KTM', votes, 0))::BIGINT AS ktm_votes,
         sum(if(franchise = 'NONE', votes, 0))::BIGINT AS none_votes
  FROM links LEFT JOIN franchise_ranking USING (postcode) GROUP BY lga
)
SELECT *, CASE greatest(bmw_votes, kawasaki_votes, ktm_votes, none_votes)
            WHEN 0 THEN 'NONE' WHEN bmw_votes THEN 'BMW' WHEN kawasaki_votes THEN 'KAWASAKI'
            WHEN ktm_votes THEN 'KTM' ELSE 'NONE' END AS franchise
FROM (SELECT lga, count(DISTINCT suburb) AS n_suburbs, count(DISTINCT postcode) AS n_postcodes
      FROM customer_density GROUP BY lga)
JOIN (SELECT lga, sum(postcode_count)::BIGINT AS n_customers FROM links GROUP BY lga) USING (lga)
JOIN votes USING (lga)
