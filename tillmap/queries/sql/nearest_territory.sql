-- uses: locality_links
WITH RECURSIVE labels(id, label) USING KEY (id) AS (
  SELECT DISTINCT a, [0, if(territory_a = 'St Peters', 1, 2), a]
  FROM locality_links WHERE territory_a != 'Other'
  UNION ALL
  SELECT b, min([label[1] + 1, label[2], label[3]])
  FROM labels JOIN locality_links ON a = id
  WHERE b NOT IN (SELECT id FROM recurring.labels)
  GROUP BY b
)
SELECT id AS suburb_row_id, label[1]::INT AS hops,
       ['St Peters', 'Hornsby'][label[2]] AS nearest_territory, label[3] AS nearest_row_id
FROM (SELECT DISTINCT a AS id FROM locality_links WHERE territory_a = 'Other')
LEFT JOIN labels USING (id)
