SELECT dimension,
       coalesce(value, 'Unknown') AS group_name,
       count(*) AS n,
       count(*) FILTER (has_salary) AS n_disclosed,
       100 * n_disclosed / n AS disclosed_pct
FROM distinct_postings
UNPIVOT INCLUDE NULLS (value FOR dimension IN (country, job_level, search_keyword, company))
GROUP BY dimension, group_name
