-- Member-mean forecast per run and target time.
WITH f AS (SELECT run_id, model, valueDateTimeOffset, CASE WHEN isnan(y_true) THEN NULL ELSE y_true END AS y_true, CASE WHEN isnan(y_pred) THEN NULL ELSE y_pred END AS y_pred FROM model_forecasts)
SELECT run_id, valueDateTimeOffset, max(y_true) AS y_true, avg(y_pred) AS y_pred, count(y_pred)::INTEGER AS members
FROM f WHERE model <> 'ensemble' GROUP BY run_id, valueDateTimeOffset
