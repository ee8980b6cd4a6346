SELECT field, model_name AS item, value
FROM standings UNPIVOT INCLUDE NULLS (value FOR field IN (mae, rmse, r2))
UNION ALL
SELECT 'best_model', model_name, mae FROM standings WHERE is_best
UNION ALL
SELECT 'bias_country', country_name, avg(residual) FROM winning_pairs GROUP BY country_name
UNION ALL
SELECT 'bias_level', level_name, avg(residual) FROM winning_pairs GROUP BY level_name
UNION ALL
SELECT 'segment_mae', segment, avg(abs(residual)) FROM winning_pairs GROUP BY segment
UNION ALL
SELECT unnest(['legacy_mae', 'industry_target_mae', 'test_rows']), 'all', unnest([18500, 8000, n])
FROM standings
WHERE is_best
