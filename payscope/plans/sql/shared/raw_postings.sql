-- The postings, with NaN read as missing.
SELECT * REPLACE (
    if(isnan(salary_min), NULL, salary_min) AS salary_min,
    if(isnan(salary_max), NULL, salary_max) AS salary_max,
    if(isnan(experience_required), NULL, experience_required) AS experience_required,
    if(isnan(salary_avg), NULL, salary_avg) AS salary_avg
)
FROM postings
