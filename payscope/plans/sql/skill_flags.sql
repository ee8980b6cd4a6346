SELECT job_id,
       [k FOR k IN configured IF len([s FOR s IN skills_list IF contains(lower(s), k)]) > 0]
           AS matched,
       len(matched)::INT AS n_matched
FROM (
    SELECT *, (SELECT coalesce(list(keyword ORDER BY keyword), []) FROM keywords) AS configured
    FROM featured_postings
)
