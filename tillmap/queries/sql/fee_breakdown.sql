-- uses: export_rows
SELECT source, branch, drop_no, raw_type, count(*) AS n_rows,
       count(*) FILTER (bad_net) AS bad_amounts, coalesce(sum(net_amount), 0)::DOUBLE AS net_total
FROM export_rows WHERE is_payment AND entry_type = 'Fee' GROUP BY ALL
