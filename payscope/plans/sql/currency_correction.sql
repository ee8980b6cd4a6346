SELECT job_id,
       country,
       coalesce(country = 'India' AND isfinite(salary_avg) AND salary_avg >= 1e6, false)
           AS converted,
       COLUMNS('salary_(?:min|max|avg)') * if(converted, 0.012::DOUBLE, 1)
FROM raw_postings
