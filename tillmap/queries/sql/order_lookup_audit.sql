-- uses: stream_order_matching
SELECT branch, drop_no, count(*) AS transactions, count(*) FILTER (n = 0) AS unmatched,
       count(*) FILTER (n > 1) AS multiplied,
       count(*) FILTER (n > 0 AND order_name IS NULL) AS matched_on_null,
       sum(greatest(n, 1))::BIGINT AS ledger_rows
FROM (SELECT row_id, branch, drop_no, order_name, count(order_row_id) AS n
      FROM stream_order_matching GROUP BY ALL)
GROUP BY ALL
