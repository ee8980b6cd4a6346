SELECT job_id,
       min(job_id) OVER advert AS first_job_id,
       count(*) OVER advert AS n_job_ids,
       coalesce(has_salary, false) AS labelled
FROM (SELECT DISTINCT * FROM raw_postings)
WINDOW advert AS (
    PARTITION BY job_title, company, location, salary_min, salary_max, description, country,
                 search_keyword, experience_required, degree_required, skills, num_skills,
                 job_level, is_remote, salary_avg, has_salary
)
QUALIFY n_job_ids > 1
