WITH jobs AS (
    SELECT job_id,
           first(if(usable, salary_avg, NULL) ORDER BY scraped_at, delivery_id) AS first_salary,
           last(if(usable, salary_avg, NULL) ORDER BY scraped_at, delivery_id) AS last_salary,
           epoch(max(scraped_at) - min(scraped_at)) / 86400 AS days_apart
    FROM featured_deliveries
    GROUP BY job_id
)
SELECT job_id,
       CASE
           WHEN first_salary IS NULL THEN 'disclosed'
           WHEN last_salary IS NULL THEN 'withdrawn'
           WHEN last_salary > first_salary THEN 'raised'
           ELSE 'cut'
       END AS change,
       first_salary,
       last_salary,
       100 * (last_salary - first_salary) / nullif(first_salary, 0) AS change_pct,
       days_apart
FROM jobs
WHERE first_salary IS DISTINCT FROM last_salary
