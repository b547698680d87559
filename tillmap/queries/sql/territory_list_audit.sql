-- uses: boundary_boxes
WITH names AS (
  SELECT unnest(['St Peters', 'Hornsby', 'excluded_lgas']) AS list, nsw_lga__3 AS name
  FROM lga_boundaries JOIN boundary_boxes USING (row_id) WHERE layer = 'lga'
  UNION SELECT 'excluded_localities', nsw_loca_2
  FROM suburb_boundaries JOIN boundary_boxes USING (row_id) WHERE layer = 'suburb'
), entries AS (
  SELECT *, (SELECT min(name) FROM names
             WHERE list = list_name AND upper(trim(name, ' ')) = upper(trim(place, ' '))) AS alike,
         list(list_name) OVER (PARTITION BY place) AS lists,
         row_number() OVER (PARTITION BY list_name, place ORDER BY row_id) AS occurrence
  FROM territory_lists
), judged AS (
  SELECT *,
         CASE WHEN list_name NOT IN ('St Peters', 'Hornsby', 'excluded_lgas', 'excluded_localities')
              THEN 'unknown_list'
              WHEN occurrence > 1 THEN 'repeated'
              WHEN alike IS NULL THEN 'not_on_map'
              WHEN NOT EXISTS (FROM names WHERE list = list_name AND name = place) THEN 'misspelt'
              WHEN list_name LIKE 'excluded%' THEN NULL
              WHEN 'excluded_lgas' IN lists THEN 'excluded'
              WHEN list_name = 'Hornsby' AND 'St Peters' IN lists THEN 'outranked' END AS problem
  FROM entries
)
SELECT row_id, list_name, place, problem, if(problem = 'misspelt', alike, NULL) AS suggestion
FROM judged WHERE problem IS NOT NULL
