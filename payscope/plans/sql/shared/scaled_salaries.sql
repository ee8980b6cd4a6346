-- Every stated salary on the raw and on the log scale.
SELECT 'raw' AS scale, salary_avg AS value FROM postings WHERE isfinite(salary_avg)
UNION ALL
SELECT 'log', ln(1 + salary_avg) FROM postings WHERE isfinite(salary_avg) AND salary_avg > -1
