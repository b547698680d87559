-- uses: sales_territories
SELECT suburb, count(DISTINCT suburb_row_id) AS n_features, territory, color_code
FROM sales_territories GROUP BY ALL
