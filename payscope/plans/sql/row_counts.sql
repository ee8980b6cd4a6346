WITH counts AS (
    SELECT (SELECT count(*) FROM postings) AS raw_rows,
           (SELECT count(*) FROM postings WHERE has_salary) AS flagged_rows,
           (SELECT count(*) FROM distinct_postings WHERE has_salary) AS labelled_rows,
           (SELECT count(*) FROM modelling_rows) AS usable_rows
)
SELECT raw_rows,
       raw_rows - flagged_rows AS unlabelled_rows,
       flagged_rows - labelled_rows AS duplicate_rows,
       labelled_rows,
       labelled_rows - usable_rows AS unusable_rows,
       usable_rows - (usable_rows + 4) // 5 AS train_rows,
       (usable_rows + 4) // 5 AS test_rows
FROM counts
