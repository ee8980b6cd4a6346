SELECT scale, count(*) AS n, median(value) AS median FROM scaled_salaries GROUP BY scale
