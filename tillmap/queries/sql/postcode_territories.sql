-- uses: sales_territories
SELECT pcode AS postcode,
       arg_min(territory, list_position(['St Peters', 'Hornsby', 'Other'], territory)) AS territory
FROM postcodes JOIN sales_territories ON locality = suburb WHERE state = 'NSW' GROUP BY pcode
