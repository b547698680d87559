-- uses: suburb_geography, stream_customer_counts
SELECT postcode, postcode_count AS n_customers,
       CASE WHEN NOT EXISTS (FROM postcodes WHERE pcode = postcode) THEN 'unknown_postcode'
            WHEN NOT EXISTS (FROM postcodes WHERE pcode = postcode AND state = 'NSW')
            THEN 'not_listed_in_state'
            WHEN NOT EXISTS (FROM postcodes JOIN suburb_boundaries
                               ON locality IS NOT DISTINCT FROM nsw_loca_2
                             WHERE pcode = postcode AND state = 'NSW') THEN 'no_boundary'
            ELSE 'outside_lgas' END AS reason
FROM stream_customer_counts ANTI JOIN suburb_geography USING (postcode)
