-- A region's lowest row has no lower neighbour, so the search starts only from such rows.
-- uses: locality_links
WITH RECURSIVE links AS (FROM locality_links WHERE territory_a = territory_b),
reached AS (
  SELECT a AS start, a AS id, territory_a AS territory FROM links GROUP BY ALL HAVING min(b) = a
  UNION
  SELECT start, b, territory FROM reached JOIN links ON a = id
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY region_id) AS region_size
  FROM (SELECT id AS suburb_row_id, territory, min(start) AS region_id FROM reached GROUP BY ALL)
)
SELECT *, region_id = first(region_id) OVER (PARTITION BY territory
                                             ORDER BY region_size DESC, region_id) AS is_main
FROM sized
