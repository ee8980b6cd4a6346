SELECT job_id, is_remote_int FROM featured_postings
