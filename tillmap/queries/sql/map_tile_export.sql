-- uses: boundary_boxes
WITH spans AS (
  SELECT zoom, positions,
         list_transform([(west + 180) / 360, (east + 180) / 360,
                         (1 - asinh(tan(radians(north))) / pi()) / 2,
                         (1 - asinh(tan(radians(south))) / pi()) / 2],
                        lambda f: least(greatest(floor(f * 2 ** zoom), 0), 2 ** zoom - 1)::INT) AS t
  FROM (SELECT *, unnest([9, 10]) AS zoom FROM boundary_boxes WHERE layer = 'suburb')
)
SELECT zoom, tile_x, tile_y, count(*) AS n_features, sum(positions)::BIGINT AS n_positions
FROM (SELECT *, unnest(generate_series(t[3], t[4]))::INT AS tile_y
      FROM (SELECT *, unnest(generate_series(t[1], t[2]))::INT AS tile_x FROM spans))
GROUP BY ALL
