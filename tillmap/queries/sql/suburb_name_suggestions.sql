-- DuckDB counts edits in bytes, so each pair's characters are first renamed to single bytes.
WITH candidates AS (
  SELECT locality, min(pcode) AS postcode, string_split(upper(trim(locality, ' ')), '') AS letters
  FROM postcodes WHERE state = 'NSW' AND locality IS NOT NULL GROUP BY locality
), names AS (
  SELECT DISTINCT nsw_loca_2 AS suburb, string_split(upper(trim(nsw_loca_2, ' ')), '') AS letters
  FROM suburb_boundaries
  WHERE nsw_loca_2 IS NOT NULL AND nsw_loca_2 NOT IN (SELECT locality FROM candidates)
), pairs AS (
  SELECT suburb, locality, postcode, n.letters AS a, c.letters AS b,
         list_distinct(list_concat(n.letters, c.letters)) AS alphabet
  FROM names n JOIN candidates c ON abs(len(n.letters) - len(c.letters)) <= 2
), nearest AS (
  SELECT suburb, locality, postcode,
         levenshtein(array_to_string([chr(list_position(alphabet, l)) FOR l IN a], ''),
                     array_to_string([chr(list_position(alphabet, l)) FOR l IN b], '')) AS distance
  FROM pairs
  QUALIFY distance <= 2 AND distance = min(distance) OVER (PARTITION BY suburb)
)
SELECT suburb, min(locality) AS suggestion, min(distance)::INT AS distance,
       count(locality) AS n_candidates, first(postcode ORDER BY locality) AS postcode
FROM names LEFT JOIN nearest USING (suburb) GROUP BY suburb
