SELECT job_id, salary_avg, log_salary FROM modelling_rows
