-- Each disclosed salary under its country and its level, with that group's quartiles and fences.
WITH disclosed AS (FROM postings WHERE has_salary AND isfinite(salary_avg)),
grouped AS (
    SELECT 'country' AS dimension, country AS group_name, job_id, salary_avg
    FROM disclosed
    WHERE country IS NOT NULL
    UNION ALL
    SELECT 'job_level', job_level, job_id, salary_avg
    FROM disclosed
    WHERE job_level IN ('Junior', 'Mid', 'Senior', 'Lead')
)
SELECT *,
       quantile_cont(salary_avg, 0.25) OVER box AS q1,
       quantile_cont(salary_avg, 0.5) OVER box AS median,
       quantile_cont(salary_avg, 0.75) OVER box AS q3,
       q1 - 1.5 * (q3 - q1) AS fence_low,
       q3 + 1.5 * (q3 - q1) AS fence_high
FROM grouped
WINDOW box AS (PARTITION BY dimension, group_name)
