-- The suburb and LGA pairs that count for territories, with the rank that the LGA alone gives.
-- uses: spatial_join
SELECT *,
       CASE WHEN lga IN (SELECT place FROM territory_lists WHERE list_name = 'St Peters') THEN 1
            WHEN lga IN (SELECT place FROM territory_lists WHERE list_name = 'Hornsby') THEN 2
            ELSE 3 END AS lga_rank,
       EXISTS (FROM territory_lists WHERE list_name = 'excluded_localities' AND place = suburb)
         AS excluded
FROM spatial_join
WHERE NOT EXISTS (FROM territory_lists WHERE list_name = 'excluded_lgas' AND place = lga)
