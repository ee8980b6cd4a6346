SELECT job_id, salary_avg FROM postings WHERE isfinite(salary_avg)
