-- uses: dated_entries
SELECT branch, source, n_purchases, mean_charge - slope * mean_gross AS flat_fee, slope AS rate,
       if(slope IS NOT NULL AND charges > 1, correlation ** 2, NULL) AS r_squared
FROM (SELECT branch, source, count(*) AS n_purchases, avg(-fee_amount) AS mean_charge,
             avg(gross_amount) AS mean_gross, count(DISTINCT fee_amount) AS charges,
             corr(fee_amount, gross_amount) AS correlation,
             if(count(DISTINCT gross_amount) > 1,
                covar_pop(-fee_amount, gross_amount) / var_pop(gross_amount), NULL) AS slope
      FROM dated_entries
      WHERE entry_type = 'Purchase' AND gross_amount > 0 AND fee_amount IS NOT NULL
      GROUP BY branch, source)
