-- The registered models' pairs, for the jobs that all of them priced.
SELECT pairs.*, registry_order
FROM pairs
JOIN candidate_models USING (model_name)
QUALIFY count(DISTINCT model_name) OVER (PARTITION BY job_id) = count(DISTINCT model_name) OVER ()
