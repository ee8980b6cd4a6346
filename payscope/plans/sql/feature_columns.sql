SELECT position, feature, if(position <= len(base), 'base', 'indicator') AS kind
FROM (
    SELECT base,
           base || ['country_' || value FOR value IN countries]
                || ['job_level_' || value FOR value IN levels] AS names,
           generate_subscripts(names, 1)::INT AS position,
           unnest(names) AS feature
    FROM feature_names
)
