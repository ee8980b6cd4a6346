SELECT job_id, experience_required, experience_tier FROM featured_postings
