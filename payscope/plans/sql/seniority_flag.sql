SELECT job_id, job_level, is_senior FROM featured_postings
