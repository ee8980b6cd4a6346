WITH trials AS (
    SELECT DISTINCT model_name,
           country_name AS left_out,
           sqrt(avg(residual ** 2) OVER (PARTITION BY model_name)) AS rmse_all
    FROM pairs
)
SELECT trials.model_name,
       left_out,
       count(residual) AS n,
       avg(abs(residual)) AS mae,
       sqrt(avg(residual ** 2)) AS rmse,
       if(max(log_salary) > min(log_salary),
          1 - avg((pred_log - log_salary) ** 2) / var_pop(log_salary), NULL) AS r2,
       rmse_all
FROM trials
LEFT JOIN pairs ON pairs.model_name = trials.model_name AND country_name <> left_out
GROUP BY ALL
