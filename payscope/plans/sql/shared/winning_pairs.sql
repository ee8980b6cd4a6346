-- The common pairs of the best model.
SELECT * FROM common_pairs WHERE model_name = (SELECT model_name FROM standings WHERE is_best)
