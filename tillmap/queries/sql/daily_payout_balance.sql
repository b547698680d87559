-- uses: ledger_calendar
SELECT branch, source, payout_date, n_entries, COLUMNS('_total$')::DOUBLE,
       (sum(net_total) OVER (feed RANGE INTERVAL 6 DAYS PRECEDING))::DOUBLE AS net_7_days,
       (sum(net_total) OVER feed)::DOUBLE AS running_net
FROM ledger_calendar
WINDOW feed AS (PARTITION BY branch, source ORDER BY payout_date)
