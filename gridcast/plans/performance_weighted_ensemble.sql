with f as (select * replace (if(isnan(y_true), null, y_true) as y_true, if(isnan(y_pred), null, y_pred) as y_pred) from model_forecasts),
m as (select * from f where model <> 'ensemble'),
t as (select run_id, min(issued_at) as issued from f group by 1),
past as (select t.run_id, m.model, avg(abs(m.y_true - m.y_pred)) as past
         from t join m on m.valueDateTimeOffset + interval 30 minute <= t.issued group by 1, 2)
select run_id, valueDateTimeOffset,
       case when count(y_pred) = count(case when past > 0 then y_pred end)
            then sum(y_pred / past) / sum(case when y_pred is not null then 1 / past end) else avg(y_pred) end as y_pred
from m left join past using (run_id, model) group by 1, 2
