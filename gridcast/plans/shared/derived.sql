-- The half-hourly dataset: derived.
-- WITH filled,
d1 AS (
  SELECT *, indo - ndf AS indo_ndf, itsdo - tsdf AS itsdo_tsdf, totalProduction - totalBSAD AS totalProduction2
  FROM filled
),
d2 AS (SELECT *, ndf - totalProduction2 AS prodError FROM d1),
d3 AS (SELECT *, netImbalanceVolume - prodError AS modelError FROM d2),
derived AS (
  SELECT valueDateTimeOffset, settlementDate, settlementPeriod, netImbalanceVolume AS premium, publishTime,
         tsdf, ndf, lag(indo, 2) OVER w AS indo, lag(itsdo, 2) OVER w AS itsdo,
         indicatedGeneration, indicatedImbalance, totalBSAD, totalProduction2 AS totalProduction,
         lag(indo_ndf, 2) OVER w AS indo_ndf, lag(itsdo_tsdf, 2) OVER w AS itsdo_tsdf, prodError,
         lag(modelError, 2) OVER w AS modelError, prodError + lag(modelError, 2) OVER w AS prodErrorAdj,
         lag(netImbalanceVolume, 2) OVER w AS HH_NET_SUM
  FROM d3
  WINDOW w AS (ORDER BY valueDateTimeOffset)
)
