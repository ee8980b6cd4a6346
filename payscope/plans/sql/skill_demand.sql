WITH named AS (
    SELECT country_name,
           family,
           count(*) OVER (PARTITION BY country_name, family) AS group_size,
           unnest(list_distinct([trim(lower(s), ' ') FOR s IN skills_list])) AS skill
    FROM distinct_postings
)
SELECT country_name,
       family,
       row_number() OVER (PARTITION BY country_name, family ORDER BY count(*) DESC, skill)::INT
           AS position,
       skill,
       count(*) AS n_postings,
       count(*) / group_size AS share
FROM named
WHERE skill <> ''
GROUP BY country_name, family, skill, group_size
QUALIFY position <= 20
