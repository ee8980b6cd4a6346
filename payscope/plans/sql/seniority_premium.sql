SELECT country_name,
       family,
       count(*) FILTER (is_senior = 1) AS n_premium,
       count(*) FILTER (is_senior = 0) AS n_standard,
       median(salary_avg) FILTER (is_senior = 1) AS median_premium,
       median(salary_avg) FILTER (is_senior = 0) AS median_standard,
       100 * (median_premium / nullif(median_standard, 0) - 1) AS premium_pct
FROM modelling_rows
GROUP BY country_name, family
