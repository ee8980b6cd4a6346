-- Each distinct usable prediction beside each modelling row of its job.
SELECT model_name, job_id, company, country_name, level_name, segment, log_salary, pred_log,
       exp(pred_log) - 1 AS pred_sal,
       salary_avg AS actual_sal,
       pred_sal - salary_avg AS residual
FROM (SELECT DISTINCT * FROM model_predictions WHERE isfinite(pred_log))
JOIN modelling_rows USING (job_id)
