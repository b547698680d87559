-- uses: ranked_pairs
SELECT suburb_row_id, lga_row_id,
       if(regexp_full_match(loc_pid, 'NSW\d+'), loc_pid[4:], NULL) AS loc_pid,
       suburb, lga, ['St Peters', 'Hornsby', 'Other'][min(lga_rank) OVER name] AS territory,
       ['red', 'blue', 'rgba(0,0,0,0)'][min(lga_rank) OVER name] AS color_code
FROM ranked_pairs JOIN suburb_boundaries ON row_id = suburb_row_id
WHERE NOT excluded
WINDOW name AS (PARTITION BY suburb)
