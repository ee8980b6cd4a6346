SELECT job_id, skills_list, well_formed FROM featured_postings
