SELECT company,
       first(company) OVER (employer ORDER BY n_rows DESC, company) AS usual_name,
       n_rows,
       count(*) OVER employer AS n_spellings
FROM (SELECT company, count(*) AS n_rows FROM postings WHERE company IS NOT NULL GROUP BY company)
WINDOW employer AS (
    PARTITION BY trim(regexp_replace(lower(company), '[ \t\r\n\x{a0}]+', ' ', 'g'), ' ')
)
QUALIFY n_spellings > 1
