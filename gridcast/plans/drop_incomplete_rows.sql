-- Grid rows without a null in any column.
-- WITH derived,
span AS (SELECT min(valueDateTimeOffset) AS lo, max(valueDateTimeOffset) AS hi FROM derived),
points AS (SELECT unnest(generate_series(lo, hi, INTERVAL 30 MINUTE)) AS g FROM span),
grid AS (
  SELECT points.g AS valueDateTimeOffset, derived.* EXCLUDE (valueDateTimeOffset)
  FROM points ASOF LEFT JOIN derived ON points.g >= derived.valueDateTimeOffset
)
SELECT * FROM grid WHERE valueDateTimeOffset IS NOT NULL AND settlementDate IS NOT NULL AND settlementPeriod IS NOT NULL AND premium IS NOT NULL AND publishTime IS NOT NULL AND tsdf IS NOT NULL AND ndf IS NOT NULL AND indo IS NOT NULL AND itsdo IS NOT NULL AND indicatedGeneration IS NOT NULL AND indicatedImbalance IS NOT NULL AND totalBSAD IS NOT NULL AND totalProduction IS NOT NULL AND indo_ndf IS NOT NULL AND itsdo_tsdf IS NOT NULL AND prodError IS NOT NULL AND modelError IS NOT NULL AND prodErrorAdj IS NOT NULL AND HH_NET_SUM IS NOT NULL
