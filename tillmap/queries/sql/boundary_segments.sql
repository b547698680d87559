-- Every segment of every ring of both boundary layers.
WITH features AS (
  SELECT layer, row_id,
         CASE geometry ->> 'type'
           WHEN 'Polygon' THEN [TRY_CAST(geometry -> 'coordinates' AS DOUBLE[][][])]
           WHEN 'MultiPolygon' THEN TRY_CAST(geometry -> 'coordinates' AS DOUBLE[][][][])
         END AS polygons
  FROM (SELECT 'suburb' AS layer, row_id, TRY_CAST(geometry_json AS JSON) AS geometry
        FROM suburb_boundaries
        UNION ALL SELECT 'lga', row_id, TRY_CAST(geometry_json AS JSON) FROM lga_boundaries)
), polygons AS (
  SELECT layer, row_id, generate_subscripts(polygons, 1) AS polygon, unnest(polygons) AS rings
  FROM features
), rings AS (
  SELECT layer, row_id, polygon, generate_subscripts(rings, 1) AS ring, unnest(rings) AS positions
  FROM polygons
)
SELECT layer, row_id, polygon, ring, p[1] AS x1, p[2] AS y1, q[1] AS x2, q[2] AS y2
FROM (SELECT layer, row_id, polygon, ring, unnest(positions) AS p,
             unnest(list_concat(positions[2:], positions[:1])) AS q
      FROM rings)
