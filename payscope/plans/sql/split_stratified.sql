SELECT job_id, job_level, salary_avg, split FROM split_rows
