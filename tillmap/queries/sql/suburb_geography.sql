-- uses: crosswalk
SELECT suburb_id, suburb, postcode, lga_id, lga FROM crosswalk
