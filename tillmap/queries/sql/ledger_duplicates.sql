-- uses: dated_entries
SELECT first_row_id, last_row_id, branch, source, payout_date, entry_type, description,
       customer_name, COLUMNS('_amount$')::DOUBLE, copies,
       (net_amount * (copies - 1))::DOUBLE AS excess_net
FROM (SELECT * EXCLUDE (row_id), min(row_id) AS first_row_id, max(row_id) AS last_row_id,
             count(*) AS copies
      FROM dated_entries GROUP BY ALL)
WHERE copies > 1
