-- uses: ranked_pairs
SELECT suburb_row_id, suburb, ['St Peters', 'Hornsby', 'Other'][own] AS own_territory,
       ['St Peters', 'Hornsby', 'Other'][first(own) OVER name] AS assigned_territory,
       first(suburb_row_id) OVER name AS cause_row_id
FROM (SELECT suburb_row_id, suburb, min(lga_rank) AS own
      FROM ranked_pairs WHERE NOT excluded GROUP BY ALL)
WINDOW name AS (PARTITION BY suburb ORDER BY own, suburb_row_id)
QUALIFY own_territory != assigned_territory
