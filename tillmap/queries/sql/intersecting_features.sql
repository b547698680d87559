-- Each suburb with each feature of either layer that shares a point with it, itself included.
-- uses: boundary_boxes
WITH candidates AS MATERIALIZED (
  SELECT a.layer AS a_layer, a.row_id AS a_id, b.layer AS b_layer, b.row_id AS b_id,
         b.west, b.south, b.east, b.north
  FROM boundary_boxes a JOIN boundary_boxes b
    ON a.west <= b.east AND b.west <= a.east AND a.south <= b.north AND b.south <= a.north
), near AS MATERIALIZED (
  SELECT a_layer, a_id, b_layer, b_id, polygon, ring, x1, y1, x2, y2
  FROM candidates JOIN boundary_segments ON layer = a_layer AND row_id = a_id
  WHERE least(x1, x2) <= east AND greatest(x1, x2) >= west
    AND least(y1, y2) <= north AND greatest(y1, y2) >= south
), touching AS (
  SELECT DISTINCT s.a_layer, s.a_id, s.b_layer, s.b_id
  FROM near s JOIN near t
    ON s.a_layer = t.b_layer AND s.a_id = t.b_id AND s.b_layer = t.a_layer AND s.b_id = t.a_id
  WHERE s.a_layer = 'suburb'
    AND greatest(least(s.x1, s.x2), least(t.x1, t.x2)) <=
        least(greatest(s.x1, s.x2), greatest(t.x1, t.x2))
    AND greatest(least(s.y1, s.y2), least(t.y1, t.y2)) <=
        least(greatest(s.y1, s.y2), greatest(t.y1, t.y2))
    AND sign((s.x2 - s.x1) * (t.y1 - s.y1) - (s.y2 - s.y1) * (t.x1 - s.x1))
      * sign((s.x2 - s.x1) * (t.y2 - s.y1) - (s.y2 - s.y1) * (t.x2 - s.x1)) <= 0
    AND sign((t.x2 - t.x1) * (s.y1 - t.y1) - (t.y2 - t.y1) * (s.x1 - t.x1))
      * sign((t.x2 - t.x1) * (s.y2 - t.y1) - (t.y2 - t.y1) * (s.x2 - t.x1)) <= 0
), corners AS MATERIALIZED (
  SELECT DISTINCT ON (a_layer, a_id, b_layer, b_id, polygon)
         a_layer, a_id, b_layer, b_id, polygon AS own_polygon, x1 AS x, y1 AS y
  FROM near WHERE ring = 1
), inside AS (
  SELECT a_layer, a_id, b_layer, b_id
  FROM corners JOIN boundary_segments ON layer = b_layer AND row_id = b_id
  WHERE (y1 > y) != (y2 > y) AND x < x1 + (y - y1) / (y2 - y1) * (x2 - x1)
  GROUP BY a_layer, a_id, b_layer, b_id, own_polygon, polygon
  HAVING count(*) % 2 = 1
)
SELECT a_id AS suburb_row_id, b_layer AS layer, b_id AS row_id
FROM (FROM touching UNION FROM inside UNION SELECT b_layer, b_id, a_layer, a_id FROM inside)
WHERE a_layer = 'suburb'
