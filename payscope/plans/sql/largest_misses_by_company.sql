SELECT model_name,
       company,
       row_number() OVER (
           PARTITION BY model_name, company
           ORDER BY abs(residual) DESC, job_id, actual_sal, pred_log
       )::INT AS position,
       job_id,
       actual_sal,
       residual
FROM pairs
WHERE company IS NOT NULL
QUALIFY position <= 3
