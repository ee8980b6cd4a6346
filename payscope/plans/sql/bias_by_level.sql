SELECT model_name,
       level_name,
       list_position(['Junior', 'Mid', 'Senior', 'Lead'], level_name) AS level_order,
       count(*) AS n,
       avg(residual) AS mean_residual
FROM pairs
GROUP BY ALL
