SELECT scraped_at::DATE AS scrape_day,
       coalesce(country, 'Unknown') AS country_name,
       count(*) AS n_rows,
       count(*) FILTER (salary_avg IS NULL) AS n_missing_salary,
       100 * n_missing_salary / n_rows AS missing_pct,
       count(*) FILTER (country NOT IN ('USA', 'UK', 'Canada', 'Australia', 'India'))
           AS n_unexpected_country,
       count(*) FILTER (job_level NOT IN ('Junior', 'Mid', 'Senior', 'Lead')) AS n_unexpected_level,
       count(*) FILTER (received_at > scraped_at + INTERVAL 24 HOURS) AS n_late
FROM deliveries
GROUP BY scrape_day, country_name
