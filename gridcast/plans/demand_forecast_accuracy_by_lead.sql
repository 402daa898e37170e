with o as (select startTime, settlementPeriod, arg_max(struct_pack(a := initialDemandOutturn, b := initialTransmissionSystemDemandOutturn), ingest_seq) as o
           from demand_outturn group by 1, 2),
v as (select distinct startTime, publishTime, settlementPeriod, nationalDemand as n, transmissionSystemDemand as t from demand_forecasts),
j as (select cast(floor((epoch_us(startTime) - epoch_us(publishTime)) / 1800000000) * 30 as bigint) as lead_minutes, o.a - n as ndf, o.b - t as tsdf
      from v join o using (startTime, settlementPeriod)),
e as (select 'ndf' as measure, lead_minutes, ndf as e from j union all select 'tsdf', lead_minutes, tsdf from j)
select measure, lead_minutes, count(*) as vintages, avg(e) as bias, avg(abs(e)) as mae, sqrt(avg(e * e)) as rmse
from e where e is not null group by 1, 2
