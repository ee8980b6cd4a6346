SELECT column_name,
       n_rows,
       n_rows - n_present AS n_missing,
       100 * n_missing / nullif(n_rows, 0) AS missing_pct
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM raw_postings)
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
