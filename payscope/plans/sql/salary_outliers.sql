SELECT dimension, group_name, job_id, salary_avg,
       if(salary_avg < fence_low, 'low', 'high') AS side,
       if(salary_avg < fence_low, fence_low, fence_high) AS fence
FROM fenced_salaries
WHERE salary_avg NOT BETWEEN fence_low AND fence_high
