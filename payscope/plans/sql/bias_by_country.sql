SELECT model_name, country_name, count(*) AS n, avg(residual) AS mean_residual
FROM pairs
GROUP BY ALL
