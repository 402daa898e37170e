-- How often the outturn fell into intervals made of the residuals known when each run was issued.
with f as (select distinct model, run_id, issued_at, valueDateTimeOffset as t, if(isnan(y_true), null, y_true) as y_true,
                  if(isnan(y_pred), null, y_pred) as y_pred from model_forecasts),
issued as (select run_id, min(issued_at) as issued from f group by 1),
scored as (select distinct model, run_id, t, y_true, y_pred, y_true - y_pred as e from f where y_true - y_pred is not null),
past as (select model, r.run_id, quantile_cont(p.e, [0.25, 0.75, 0.1, 0.9, 0.025, 0.975]) as q
         from (select distinct model, run_id from scored) r join issued using (run_id) join scored p using (model)
         where p.t + interval 30 minute <= issued group by 1, 2),
ends as (select model, run_id, [0.5, 0.8, 0.95][k] as c, q[2 * k - 1] as lo, q[2 * k] as hi from past, range(1, 4) r(k))
select model, c::double as confidence_level, count(*) as forecasts,
       100 * avg(if(e between lo - 0.000001 and hi + 0.000001, 1.0, 0.0)) as covered_pct, avg(hi - lo) as mean_width
from scored join ends using (model, run_id) group by 1, 2
