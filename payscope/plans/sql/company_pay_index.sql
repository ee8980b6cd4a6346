SELECT company,
       count(*) AS n,
       median(salary_avg / market_pay) AS pay_index,
       count(*) FILTER (salary_avg > market_pay) AS n_above_market
FROM (
    SELECT *, median(salary_avg) OVER (PARTITION BY country, job_level) AS market_pay
    FROM modelling_rows
)
WHERE company IS NOT NULL AND market_pay > 0
GROUP BY company
