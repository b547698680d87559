-- uses: named_payments
SELECT row_id, order_row_id, branch, source, drop_no, payout_date, entry_type, description,
       customer_name, gross_amount, fee_amount, net_amount
FROM named_payments
QUALIFY NOT bool_or(no_orders OR bad_date OR bad_gross OR bad_net)
            OVER (PARTITION BY branch, source, drop_no)
