WITH tested AS (
    SELECT *, len([s FOR s IN skills_list IF contains(lower(s), keyword)]) > 0 AS asked
    FROM (SELECT *, unnest((SELECT list(keyword) FROM keywords)) AS keyword FROM modelling_rows)
)
SELECT keyword,
       country_name,
       count(*) FILTER (asked) AS n_with,
       count(*) FILTER (NOT asked) AS n_without,
       median(salary_avg) FILTER (asked) AS median_with,
       median(salary_avg) FILTER (NOT asked) AS median_without,
       100 * (median_with / nullif(median_without, 0) - 1) AS premium_pct
FROM tested
GROUP BY keyword, country_name
