-- Mean and population spread of per-run MAE per model.
WITH f AS (SELECT run_id, model, valueDateTimeOffset, CASE WHEN isnan(y_true) THEN NULL ELSE y_true END AS y_true, CASE WHEN isnan(y_pred) THEN NULL ELSE y_pred END AS y_pred FROM model_forecasts),
runs AS (SELECT model, run_id, avg(abs(y_true - y_pred)) AS mae FROM f WHERE y_true IS NOT NULL AND y_pred IS NOT NULL GROUP BY model, run_id)
SELECT model, avg(mae) AS mae_mean, stddev_pop(mae) AS mae_std, count(*) AS runs FROM runs GROUP BY model
