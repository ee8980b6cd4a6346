SELECT job_id, country, job_level, log_salary, num_skills, experience_tier, is_senior,
       is_remote_int, skill_python, skill_sql, skill_spark, skill_aws
FROM (SELECT DISTINCT * EXCLUDE (delivery_id, scraped_at, received_at) FROM featured_deliveries)
WHERE usable
