-- Both directions of every contact between localities that have a territory.
-- uses: sales_territories
WITH localities AS (SELECT DISTINCT suburb_row_id AS id, territory FROM sales_territories)
SELECT a.id AS a, b.id AS b, a.territory AS territory_a, b.territory AS territory_b
FROM intersecting_features
JOIN localities a ON a.id = suburb_row_id
JOIN localities b ON b.id = row_id
WHERE layer = 'suburb'
