-- The dated entries that name a customer.
-- uses: dated_entries
SELECT *, lower(regexp_replace(trim(customer_name, ' '), ' +', ' ', 'g')) AS customer
FROM dated_entries
WHERE trim(customer_name, ' ') NOT IN ('', '--')
