SELECT * EXCLUDE (company, log_salary) FROM pairs
