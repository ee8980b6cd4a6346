SELECT job_id, job_title, company, location, salary_min, salary_max, description, country,
       search_keyword, experience_required, degree_required, skills, num_skills, job_level,
       is_remote, salary_avg, has_salary, skills_list
FROM distinct_postings
WHERE has_salary
