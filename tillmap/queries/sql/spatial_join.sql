-- uses: intersecting_features
SELECT suburb_row_id, l.row_id AS lga_row_id, nsw_loca_2 AS suburb, nsw_lga__3 AS lga
FROM intersecting_features f
JOIN suburb_boundaries s ON s.row_id = suburb_row_id
JOIN lga_boundaries l ON l.row_id = f.row_id
WHERE layer = 'lga'
