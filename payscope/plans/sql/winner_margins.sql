WITH
rival AS (SELECT model_name, job_id, avg(abs(residual)) AS miss FROM common_pairs GROUP BY ALL),
best AS (SELECT model_name, job_id, avg(abs(residual)) AS miss FROM winning_pairs GROUP BY ALL)
SELECT rival.model_name,
       best.model_name AS winner,
       count(*) AS n_jobs,
       avg(rival.miss - best.miss) AS margin,
       stddev_samp(rival.miss - best.miss) / sqrt(count(*)) AS standard_error,
       100 * avg((rival.miss < best.miss)::INT) AS closer_pct,
       coalesce(margin > 1.96 * standard_error, false) AS is_clear
FROM rival
JOIN best ON rival.job_id = best.job_id AND rival.model_name <> best.model_name
GROUP BY rival.model_name, best.model_name
