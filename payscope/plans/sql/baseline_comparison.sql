SELECT model_name,
       country_name,
       count(*) AS n,
       avg(abs(residual)) AS mae,
       18500 - mae AS improvement,
       100 * improvement / 18500 AS improvement_pct,
       mae - 8000 AS gap_to_target
FROM pairs
GROUP BY model_name, country_name
