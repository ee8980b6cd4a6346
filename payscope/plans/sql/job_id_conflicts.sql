WITH versions AS (SELECT *, count(*) AS copies FROM raw_postings GROUP BY ALL),
-- A value is wrapped in a list so that null counts as one.
varieties AS (
    SELECT job_id,
           sum(copies)::BIGINT AS n_rows,
           count(*) AS n_versions,
           count(DISTINCT [COLUMNS(* EXCLUDE (job_id, copies))])
    FROM versions
    GROUP BY job_id
),
declared AS (SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE postings))
SELECT job_id, n_rows, n_versions, string_agg(column_name, ',' ORDER BY place) AS differing_columns
FROM varieties
UNPIVOT (n_values FOR column_name IN (COLUMNS(* EXCLUDE (job_id, n_rows, n_versions))))
JOIN declared USING (column_name)
WHERE n_values > 1
GROUP BY ALL
