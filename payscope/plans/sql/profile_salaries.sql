WITH centred AS (
    SELECT *, value - avg(value) OVER (PARTITION BY scale) AS deviation FROM scaled_salaries
)
SELECT scale,
       count(value) AS n,
       (SELECT count(*) FROM postings) - count(value) AS n_left_out,
       min(value) AS min_value,
       max(value) AS max_value,
       avg(value) AS mean,
       median(value) AS median,
       if(max_value > min_value, avg(deviation ** 3) / avg(deviation ** 2) ** 1.5, NULL) AS skewness
FROM (VALUES ('raw'), ('log')) AS scales (scale)
LEFT JOIN centred USING (scale)
GROUP BY scale
