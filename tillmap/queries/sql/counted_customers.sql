-- uses: branded_report
SELECT p_code AS postcode, brand FROM branded_report
WHERE is_first AND state = 'NSW' AND p_code IS NOT NULL
