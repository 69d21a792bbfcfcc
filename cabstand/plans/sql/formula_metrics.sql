-- The stored evaluation of the formula, without the time of the run.
SELECT 'simple_linear_model' AS model_type, rmse, mae, correlation
FROM model_comparison
WHERE formula = 'improved'
