SELECT (3 - bit_count(grouping(country_name, level_name, family)))::INT AS grain,
       coalesce(country_name, 'All') AS country_name,
       coalesce(level_name, 'All') AS level_name,
       coalesce(family, 'All') AS family,
       count(*) AS n,
       avg(salary_avg) AS mean_salary,
       quantile_cont(salary_avg, 0.25) AS p25,
       quantile_cont(salary_avg, 0.5) AS median,
       quantile_cont(salary_avg, 0.75) AS p75
FROM modelling_rows
GROUP BY ROLLUP (country_name, level_name, family)
HAVING count(*) > 0
