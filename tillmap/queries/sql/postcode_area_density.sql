-- uses: boundary_measures, stream_customer_counts
WITH names AS (
  SELECT locality, sum(area * cos(radians(centroid_lat)) * 111.195 ** 2) AS land
  FROM (SELECT nsw_loca_2 AS locality, min(row_id) AS row_id
        FROM suburb_boundaries GROUP BY nsw_loca_2, geometry_json)
  JOIN boundary_measures USING (row_id)
  GROUP BY locality
), portions AS (
  SELECT pcode AS postcode, round(land * 1e6 / count(*) OVER (PARTITION BY locality)) AS metres
  FROM (SELECT DISTINCT locality, pcode FROM postcodes WHERE state = 'NSW' AND pcode IS NOT NULL)
  JOIN names USING (locality)
), densities AS (
  SELECT postcode, area_km2, coalesce(postcode_count, 0) AS n_customers,
         n_customers / area_km2 AS customers_per_km2
  FROM (SELECT postcode, sum(metres) / 1e6 AS area_km2 FROM portions GROUP BY postcode)
  LEFT JOIN stream_customer_counts USING (postcode)
  WHERE area_km2 > 0
)
SELECT *, (1 + 5 * (row_number() OVER (ORDER BY customers_per_km2, postcode) - 1)
               // count(*) OVER ())::INT AS shade
FROM densities
