SELECT row_id, owner_id, owner_name, state, p_code, franchise, count(*) OVER owner AS n_rows
FROM customer_report
WINDOW owner AS (PARTITION BY owner_id)
QUALIFY row_id = min(row_id) OVER owner
