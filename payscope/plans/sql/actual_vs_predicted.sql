SELECT model_name, job_id, segment, actual_sal, pred_sal,
       min(actual_sal) OVER () AS line_min,
       max(actual_sal) OVER () AS line_max
FROM winning_pairs
