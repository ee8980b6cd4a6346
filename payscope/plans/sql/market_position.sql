SELECT job_id, country, job_level, salary_avg,
       count(*) OVER market AS n_market,
       100 * (rank() OVER by_pay - 1 + count(*) OVER same_pay / 2) / n_market AS percentile
FROM modelling_rows
WINDOW market AS (PARTITION BY country, job_level),
       by_pay AS (PARTITION BY country, job_level ORDER BY salary_avg),
       same_pay AS (PARTITION BY country, job_level, salary_avg)
