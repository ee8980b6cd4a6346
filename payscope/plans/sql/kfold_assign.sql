SELECT job_id, job_level, salary_avg, (ntile(5) OVER (ORDER BY place) - 1)::INT AS fold
FROM split_rows
WHERE split = 'train'
