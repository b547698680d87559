-- uses: boundary_boxes
WITH rings AS (
  SELECT row_id, if(ring = 1, 1, -1) AS weight, sum(twice_area) / 2 AS area,
         sum(sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2)) AS length,
         sum((x1 + x2 - 2 * west) * twice_area) / nullif(3 * sum(twice_area), 0) + min(west) AS x,
         sum((y1 + y2 - 2 * south) * twice_area) / nullif(3 * sum(twice_area), 0) + min(south) AS y
  FROM (SELECT *, (x1 - west) * (y2 - south) - (x2 - west) * (y1 - south) AS twice_area
        FROM boundary_segments JOIN boundary_boxes USING (layer, row_id) WHERE layer = 'suburb')
  GROUP BY row_id, polygon, ring
), shapes AS (
  SELECT row_id, sum(weight * abs(area)) AS area, sum(length) AS perimeter,
         sum(weight * abs(area) * x) AS moment_x, sum(weight * abs(area) * y) AS moment_y
  FROM rings GROUP BY row_id
)
SELECT row_id, area, perimeter, if(area > 0, moment_x / area, NULL) AS centroid_lon,
       if(area > 0, moment_y / area, NULL) AS centroid_lat,
       west AS min_lon, south AS min_lat, east AS max_lon, north AS max_lat
FROM suburb_boundaries
LEFT JOIN shapes USING (row_id)
LEFT JOIN (FROM boundary_boxes WHERE layer = 'suburb') USING (row_id)
