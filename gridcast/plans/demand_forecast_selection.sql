-- Latest demand forecast vintage published at least one hour before each target start.
SELECT startTime AS valueDateTimeOffset, settlementPeriod, publishTime,
       transmissionSystemDemand AS tsdf, nationalDemand AS ndf
FROM (SELECT *, row_number() OVER (PARTITION BY startTime ORDER BY publishTime DESC) AS rn
      FROM demand_forecasts WHERE publishTime <= startTime - INTERVAL 1 HOUR)
WHERE rn = 1
