WITH occurrences AS (
    SELECT place, job_id, split,
           unnest(regexp_extract_all(lower(description), '[\p{L}\p{Nd}]{2,}')) AS term
    FROM split_rows
),
counts AS (
    SELECT *,
           count(*)::INT AS tf,
           count(*) FILTER (split = 'train') OVER (PARTITION BY term) AS df
    FROM occurrences
    GROUP BY place, job_id, split, term
),
weighted AS (
    SELECT *,
           tf * (ln((SELECT 1 + count(*) FROM split_rows WHERE split = 'train') / (1 + df)) + 1)
               AS raw
    FROM counts
    WHERE df > 0
)
SELECT job_id, split, term, tf, df, raw / sqrt(sum(raw ** 2) OVER (PARTITION BY place)) AS weight
FROM weighted
