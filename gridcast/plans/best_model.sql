-- Lowest-MAE model, earliest listed on ties.
WITH f AS (SELECT run_id, model, valueDateTimeOffset, CASE WHEN isnan(y_true) THEN NULL ELSE y_true END AS y_true, CASE WHEN isnan(y_pred) THEN NULL ELSE y_pred END AS y_pred FROM model_forecasts),
metrics AS (
  SELECT model, avg(abs(y_true - y_pred)) AS mae, sqrt(avg((y_true - y_pred) ^ 2)) AS rmse, count(*) AS n
  FROM f WHERE y_true IS NOT NULL AND y_pred IS NOT NULL GROUP BY model
), best AS (
  SELECT model, mae, rmse FROM metrics
  ORDER BY mae, CASE model WHEN 'ridge' THEN 0 WHEN 'lasso' THEN 1 WHEN 'gbt' THEN 2 WHEN 'ensemble' THEN 3 ELSE 4 END, model
  LIMIT 1
)
SELECT * FROM best
