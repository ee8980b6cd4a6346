-- The feed, with NaN read as missing and its times in UTC.
SELECT * REPLACE (
    make_timestamp(epoch_us(scraped_at)) AS scraped_at,
    make_timestamp(epoch_us(received_at)) AS received_at,
    if(isnan(salary_min), NULL, salary_min) AS salary_min,
    if(isnan(salary_max), NULL, salary_max) AS salary_max,
    if(isnan(experience_required), NULL, experience_required) AS experience_required,
    if(isnan(salary_avg), NULL, salary_avg) AS salary_avg
)
FROM posting_feed
