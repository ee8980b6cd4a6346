WITH last_scrapes AS (
    SELECT *, date_trunc('week', scraped_at)::DATE AS week_start
    FROM deliveries
    QUALIFY row_number() OVER (
        PARTITION BY job_id, week_start ORDER BY scraped_at DESC, delivery_id DESC) = 1
), observations AS (
    SELECT week_start, coalesce(country, 'Unknown') AS country_name,
           coalesce(job_level, 'Unknown') AS level_name, salary_avg
    FROM last_scrapes
    WHERE has_salary AND isfinite(salary_avg) AND salary_avg > -1
)
SELECT DISTINCT week_start, country_name, level_name,
       count(*) OVER (market RANGE CURRENT ROW) AS n,
       median(salary_avg) OVER (market RANGE CURRENT ROW) AS median_salary,
       count(*) OVER (market RANGE 21 PRECEDING) AS n_4w,
       median(salary_avg) OVER (market RANGE 21 PRECEDING) AS median_4w,
       median_salary / nullif(
           median(salary_avg) OVER (market RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING), 0
       ) AS week_ratio
FROM observations
WINDOW market AS (PARTITION BY country_name, level_name ORDER BY week_start - DATE '1970-01-01')
