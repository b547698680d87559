-- uses: typed_history
SELECT branch, source, count(listed) > 0 AS listed, max(payout_date) AS mark,
       count(payout_date) AS dated_rows, count(row_id) - count(payout_date) AS undated_rows,
       ((SELECT max(payout_date) FROM typed_history) - max(payout_date))::INT AS days_behind
FROM typed_history
FULL JOIN (SELECT DISTINCT branch, source, true AS listed FROM feeds) USING (branch, source)
GROUP BY branch, source
