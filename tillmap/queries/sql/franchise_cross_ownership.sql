-- uses: branded_report
WITH held AS (
  SELECT *, count(*) OVER (PARTITION BY brand) AS holders
  FROM (SELECT DISTINCT owner_id, brand FROM branded_report
        WHERE state = 'NSW' AND owner_id IS NOT NULL)
)
SELECT a.brand AS franchise, b.brand AS other_franchise, count(*) AS n_owners,
       count(*) / min(a.holders) AS share
FROM held a JOIN held b USING (owner_id) GROUP BY ALL
