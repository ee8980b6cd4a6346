WITH markets AS (
    SELECT country,
           count(*) AS n,
           count(*) FILTER (salary_avg >= 1e6) AS n_million,
           median(salary_avg) AS median_salary,
           (SELECT median(salary_avg) FROM modelling_rows WHERE country <> own.country)
               AS median_elsewhere
    FROM modelling_rows AS own
    WHERE country IS NOT NULL
    GROUP BY country
)
SELECT *, median_salary / nullif(median_elsewhere, 0) AS scale_ratio FROM markets
