-- The model inputs in order: the base features, then the indicators.
SELECT ['num_skills', 'experience_tier', 'is_senior', 'is_remote_int',
        'skill_python', 'skill_sql', 'skill_spark', 'skill_aws'] AS base,
       list_sort(list_distinct(coalesce(list(country), []))) AS countries,
       list_sort(list_distinct(coalesce(list(job_level), []))) AS levels
FROM modelling_rows
