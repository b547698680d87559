-- uses: export_rows
SELECT branch, source, payout_date, count(*) AS n_entries,
       coalesce(sum(gross_amount), 0)::DOUBLE AS gross_total,
       coalesce(sum(fee_amount), 0)::DOUBLE AS fee_total,
       coalesce(sum(net_amount), 0)::DOUBLE AS net_total
FROM (SELECT DISTINCT branch, source, payout_date, entry_type, description, COLUMNS('_amount$')
      FROM export_rows WHERE is_payment AND payout_date IS NOT NULL AND NOT (bad_gross OR bad_net))
GROUP BY ALL
