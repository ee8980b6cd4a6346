SELECT job_id, log_salary, num_skills, experience_tier, is_senior, is_remote_int,
       skill_python, skill_sql, skill_spark, skill_aws,
       [name FOR name IN ['country_' || country, 'job_level_' || job_level] IF name IS NOT NULL]
           AS indicators
FROM modelling_rows
