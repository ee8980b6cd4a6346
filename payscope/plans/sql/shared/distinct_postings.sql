-- Each different posting once.
SELECT DISTINCT * FROM featured_postings
