SELECT 'country' AS column_name, country AS value, count(*) AS n_rows
FROM postings
WHERE country NOT IN ('USA', 'UK', 'Canada', 'Australia', 'India')
GROUP BY country
UNION ALL
SELECT 'job_level', job_level, count(*)
FROM postings
WHERE job_level NOT IN ('Junior', 'Mid', 'Senior', 'Lead')
GROUP BY job_level
