SELECT DISTINCT *, 'kept' AS origin
FROM raw_postings
WHERE job_id NOT IN (SELECT job_id FROM deliveries)
UNION ALL BY NAME
SELECT * EXCLUDE (delivery_id, scraped_at, received_at),
       if(job_id IN (SELECT job_id FROM postings), 'updated', 'inserted') AS origin
FROM deliveries
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY scraped_at DESC, delivery_id DESC) = 1
