-- A fifth of the rows is held out, shared between the levels by largest remainder.
WITH strata AS (
    SELECT job_level,
           sum(count(*)) OVER () AS n,
           (n + 4) // 5 AS wanted,
           count(*) * wanted // n AS whole,
           count(*) * wanted % n AS remainder
    FROM seeded_rows
    GROUP BY job_level
),
quotas AS (
    SELECT job_level AS stratum,
           row_number() OVER (ORDER BY remainder DESC, job_level NULLS FIRST) AS claim,
           whole + (claim <= wanted - sum(whole) OVER ())::INT AS quota
    FROM strata
)
SELECT seeded_rows.*,
       if(row_number() OVER (PARTITION BY job_level ORDER BY place) <= quota, 'test', 'train')
           AS split
FROM seeded_rows
JOIN quotas ON job_level IS NOT DISTINCT FROM stratum
