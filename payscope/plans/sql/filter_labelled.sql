SELECT * FROM raw_postings WHERE has_salary
