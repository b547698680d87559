-- uses: refreshed_payments
SELECT branch, source, drop_no,
       CASE WHEN n_read IS NULL THEN 'no_input' WHEN reason IS NOT NULL THEN 'failed'
            WHEN n_added > 0 THEN 'updated' ELSE 'no_new_rows' END AS status,
       reason, coalesce(n_read, 0) AS rows_read, coalesce(n_added, 0) AS rows_added,
       coalesce(n_skipped, 0) AS rows_skipped, mark_before, mark_after
FROM refresh_steps
LEFT JOIN (SELECT branch, source, drop_no, count(*) AS n_read FROM export_rows GROUP BY ALL)
  USING (branch, source, drop_no)
LEFT JOIN (SELECT branch, source, drop_no, count(*) FILTER (is_new) AS n_added,
                  count(*) FILTER (NOT is_new) AS n_skipped
           FROM refreshed_payments GROUP BY ALL) USING (branch, source, drop_no)
