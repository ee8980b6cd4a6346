SELECT job_id, job_level, segment FROM featured_postings
