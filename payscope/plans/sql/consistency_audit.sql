WITH counts AS (
    SELECT count(*) AS n_rows,
           count(*) FILTER (has_salary AND salary_avg IS NULL) AS flag_without_salary,
           count(salary_avg) FILTER (has_salary IS NOT TRUE) AS salary_without_flag,
           count(*) FILTER (salary_min > salary_max) AS min_above_max,
           count(*) FILTER (
               isfinite(salary_min) AND isfinite(salary_max) AND isfinite(salary_avg)
               AND abs(salary_avg - (salary_min + salary_max) / 2) > 0.01
           ) AS not_midpoint,
           count(skills) FILTER (NOT well_formed) AS malformed_skills,
           count(*) FILTER (well_formed AND num_skills <> len(skills_list)) AS wrong_skill_count
    FROM featured_postings
)
SELECT rule, n_failed, 100 * n_failed / nullif(n_rows, 0) AS failed_pct
FROM counts
UNPIVOT (n_failed FOR rule IN (COLUMNS(* EXCLUDE n_rows)))
