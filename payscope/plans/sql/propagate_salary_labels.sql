WITH RECURSIVE members AS (
    SELECT job_id, country, company, job_title,
           if(country = 'India' AND salary_avg >= 1e6, salary_avg * 0.012, salary_avg) AS usd,
           CASE WHEN usable THEN ln(1 + usd) END AS known
    FROM distinct_postings
),
spread AS (
    SELECT *, 0 AS step, coalesce(known, avg(known) OVER ()) AS value FROM members
    UNION ALL
    SELECT * REPLACE (
        step + 1 AS step,
        coalesce(
            known,
            (avg(value) OVER (PARTITION BY country, company)
             + avg(value) OVER (PARTITION BY country, job_title)) / 2
        ) AS value
    )
    FROM spread
    WHERE step < 20
)
SELECT job_id, value AS est_log, exp(value) - 1 AS est_salary
FROM spread
WHERE step = 20 AND known IS NULL AND value IS NOT NULL
