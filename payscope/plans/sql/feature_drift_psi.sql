-- The training rows are the period without a week.
WITH periods AS (
    SELECT week_start,
           coalesce(COLUMNS(['num_skills', 'experience_tier', 'is_senior', 'is_remote_int',
                             'skill_python', 'skill_sql', 'skill_spark', 'skill_aws']), 0)::VARCHAR,
           country,
           job_level
    FROM (
        SELECT *, date_trunc('week', scraped_at)::DATE AS week_start FROM featured_deliveries
        UNION ALL BY NAME
        SELECT * FROM split_rows WHERE split = 'train'
    )
),
shares AS (
    SELECT week_start, feature, coalesce('=' || value, '') AS label,
           sum(count(*)) OVER (PARTITION BY week_start, feature)::BIGINT AS n,
           count(*) / n AS share
    FROM periods UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE week_start)))
    GROUP BY week_start, feature, value
),
weeks AS (SELECT DISTINCT week_start, feature, n FROM shares WHERE week_start IS NOT NULL),
training AS (SELECT feature, label, share AS expected FROM shares WHERE week_start IS NULL),
compared AS (
    SELECT week_start, feature, n,
           greatest(coalesce(share, 0), 1e-4) AS a,
           greatest(coalesce(expected, 0), 1e-4) AS e
    FROM weeks
    JOIN training USING (feature)
    FULL JOIN (FROM shares WHERE week_start IS NOT NULL) USING (week_start, feature, n, label)
)
SELECT week_start, feature, n, sum((a - e) * ln(a / e)) AS psi FROM compared GROUP BY ALL
