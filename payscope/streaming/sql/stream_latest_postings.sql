SELECT * EXCLUDE (delivery_id, scraped_at, received_at),
       delivery_id,
       scraped_at,
       min(scraped_at) OVER (PARTITION BY job_id) AS first_scraped_at,
       count(*) OVER (PARTITION BY job_id) AS n_deliveries
FROM deliveries
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY scraped_at DESC, delivery_id DESC) = 1
