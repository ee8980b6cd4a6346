SELECT delivery_id,
       job_id,
       [if(country = value, 1, 0) FOR value IN known.countries] AS country_flags,
       [if(job_level = value, 1, 0) FOR value IN known.levels] AS level_flags
FROM (SELECT *, (SELECT feature_names FROM feature_names) AS known FROM deliveries)
