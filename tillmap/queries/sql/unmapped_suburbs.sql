-- uses: crosswalk
SELECT row_id AS suburb_row_id, nsw_loca_2 AS suburb,
       CASE WHEN row_id NOT IN (SELECT row_id FROM boundary_boxes WHERE layer = 'suburb')
            THEN 'no_geometry'
            WHEN row_id NOT IN (SELECT c.suburb_row_id FROM crosswalk c) THEN 'outside_lgas'
            ELSE 'no_postcode' END AS reason
FROM suburb_boundaries
WHERE row_id NOT IN (SELECT c.suburb_row_id FROM crosswalk c WHERE postcode IS NOT NULL)
