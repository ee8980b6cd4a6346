-- The postings that models learn from and are judged on.
SELECT * FROM distinct_postings WHERE usable
