-- uses: spatial_join
SELECT suburb_row_id, p.row_id AS postcode_row_id, lga_row_id, lc_ply_pid AS suburb_id, suburb,
       pcode AS postcode, lg_ply_pid AS lga_id, lga
FROM spatial_join
JOIN suburb_boundaries s ON s.row_id = suburb_row_id
JOIN lga_boundaries l ON l.row_id = lga_row_id
LEFT JOIN (FROM postcodes WHERE state = 'NSW') p ON locality IS NOT DISTINCT FROM suburb
