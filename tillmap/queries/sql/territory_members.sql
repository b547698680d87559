-- uses: ranked_pairs
SELECT list_name AS territory, suburb, count(DISTINCT lga) AS n_lgas,
       count(*) OVER (PARTITION BY suburb) = 2 AS contested, excluded
FROM ranked_pairs JOIN territory_lists ON place = lga AND list_name IN ('St Peters', 'Hornsby')
GROUP BY list_name, suburb, excluded
