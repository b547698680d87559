-- uses: export_rows
SELECT branch, source, drop_no,
       CASE WHEN bool_or(no_orders) THEN 'no_orders' WHEN bool_or(bad_date) THEN 'bad_date'
            ELSE 'bad_amount' END AS reason,
       count(*) AS n_rows, count(*) FILTER (bad_date) AS bad_dates,
       count(*) FILTER (bad_gross) + count(*) FILTER (bad_net) AS bad_amounts
FROM export_rows
GROUP BY branch, source, drop_no
HAVING bool_or(no_orders OR bad_date OR bad_gross OR bad_net)
