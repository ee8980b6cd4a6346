SELECT model_name,
       exp(floor(pred_log * 10) / 10) - 1 AS band_low,
       exp((floor(pred_log * 10) + 1) / 10) - 1 AS band_high,
       count(*) AS n,
       avg(pred_sal) AS mean_predicted,
       avg(actual_sal) AS mean_actual,
       avg(abs(residual)) AS mae
FROM pairs
GROUP BY ALL
