SELECT job_id,
       (
           [coalesce(num_skills, 0), experience_tier, is_senior, coalesce(is_remote_int, 0),
            skill_python, skill_sql, skill_spark, skill_aws]
           || [if(country = value, 1, 0) FOR value IN known.countries]
           || [if(job_level = value, 1, 0) FOR value IN known.levels]
       )::DOUBLE[] AS features,
       log_salary
FROM (SELECT *, (SELECT feature_names FROM feature_names) AS known FROM modelling_rows)
