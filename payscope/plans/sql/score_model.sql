SELECT model_name,
       count(*) AS n,
       avg(abs(residual)) AS mae,
       sqrt(avg(residual ** 2)) AS rmse,
       if(max(log_salary) > min(log_salary),
          1 - avg((pred_log - log_salary) ** 2) / var_pop(log_salary), NULL) AS r2
FROM pairs
GROUP BY model_name
