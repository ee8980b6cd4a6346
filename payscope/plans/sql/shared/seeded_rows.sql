-- The modelling rows, numbered in the seeded order.
SELECT *,
       row_number() OVER (
           ORDER BY md5('42:' || job_id), job_id,
                    job_title NULLS FIRST, company NULLS FIRST, location NULLS FIRST,
                    salary_min NULLS FIRST, salary_max NULLS FIRST, description NULLS FIRST,
                    country NULLS FIRST, search_keyword NULLS FIRST,
                    experience_required NULLS FIRST, degree_required NULLS FIRST,
                    skills NULLS FIRST, num_skills NULLS FIRST, job_level NULLS FIRST,
                    is_remote NULLS FIRST, salary_avg
       ) AS place
FROM modelling_rows
