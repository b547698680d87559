SELECT *, if(upper(franchise) IN ('BMW', 'KAWASAKI', 'KTM'), upper(franchise), 'NONE') AS brand,
       row_id = min(row_id) OVER (PARTITION BY owner_id) AS is_first
FROM customer_report
