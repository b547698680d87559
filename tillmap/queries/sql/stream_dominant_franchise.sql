-- uses: franchise_ranking
SELECT postcode, arg_min(franchise, place) AS franchise, max(votes) AS votes,
       sum(votes)::BIGINT AS total_votes,
       max(votes) - coalesce(max(votes) FILTER (place = 2), 0) AS margin
FROM franchise_ranking GROUP BY postcode
