-- Postings and deliveries with their target and base features.
SELECT *,
       coalesce(has_salary AND isfinite(salary_avg) AND salary_avg > -1, false) AS usable,
       CASE WHEN usable THEN ln(1 + salary_avg) END AS log_salary,
       CASE
           WHEN experience_required IS NULL THEN 1
           WHEN experience_required <= 2 THEN 0
           WHEN experience_required <= 5 THEN 1
           WHEN experience_required <= 9 THEN 2
           ELSE 3
       END AS experience_tier,
       if(job_level IN ('Senior', 'Lead'), 1, 0) AS is_senior,
       if(is_senior = 1, 'Premium (Senior/Lead)', 'Standard (Junior/Mid)') AS segment,
       is_remote::INT AS is_remote_int,
       (len([s FOR s IN skills_list IF contains(lower(s), 'python')]) > 0)::INT AS skill_python,
       (len([s FOR s IN skills_list IF contains(lower(s), 'sql')]) > 0)::INT AS skill_sql,
       (len([s FOR s IN skills_list IF contains(lower(s), 'spark')]) > 0)::INT AS skill_spark,
       (len([s FOR s IN skills_list IF contains(lower(s), 'aws')]) > 0)::INT AS skill_aws,
       coalesce(country, 'Unknown') AS country_name,
       coalesce(job_level, 'Unknown') AS level_name,
       coalesce(search_keyword, 'Unknown') AS family
FROM parsed_rows
