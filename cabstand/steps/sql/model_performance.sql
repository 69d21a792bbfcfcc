SELECT * FROM formula_metrics
