-- The registered models' scores on their common pairs.
SELECT model_name,
       count(*) AS n,
       avg(abs(residual)) AS mae,
       sqrt(avg(residual ** 2)) AS rmse,
       if(max(log_salary) > min(log_salary),
          1 - avg((pred_log - log_salary) ** 2) / var_pop(log_salary), NULL) AS r2,
       row_number() OVER (ORDER BY avg(abs(residual)), registry_order, model_name) = 1 AS is_best,
       18500 - mae AS improvement,
       100 * improvement / 18500 AS improvement_pct,
       mae - 8000 AS gap_to_target
FROM common_pairs
GROUP BY model_name, registry_order
