-- Size, time span, duplicates and null counts per column of the built dataset.
-- WITH derived,
stats AS (
  SELECT count(*) AS row_count, min(valueDateTimeOffset) AS min_ts, max(valueDateTimeOffset) AS max_ts,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM derived)) AS duplicate_rows
  FROM derived
),
nulls AS (
  UNPIVOT (SELECT
    count(*) - count(valueDateTimeOffset) AS valueDateTimeOffset, count(*) - count(settlementDate) AS settlementDate,
    count(*) - count(settlementPeriod) AS settlementPeriod, count(*) - count(premium) AS premium,
    count(*) - count(publishTime) AS publishTime, count(*) - count(tsdf) AS tsdf, count(*) - count(ndf) AS ndf,
    count(*) - count(indo) AS indo, count(*) - count(itsdo) AS itsdo,
    count(*) - count(indicatedGeneration) AS indicatedGeneration, count(*) - count(indicatedImbalance) AS indicatedImbalance,
    count(*) - count(totalBSAD) AS totalBSAD, count(*) - count(totalProduction) AS totalProduction,
    count(*) - count(indo_ndf) AS indo_ndf, count(*) - count(itsdo_tsdf) AS itsdo_tsdf,
    count(*) - count(prodError) AS prodError, count(*) - count(modelError) AS modelError,
    count(*) - count(prodErrorAdj) AS prodErrorAdj, count(*) - count(HH_NET_SUM) AS HH_NET_SUM
  FROM derived) ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
SELECT column_name, null_count::BIGINT AS null_count, 100.0 * null_count / row_count AS null_pct,
       row_count::BIGINT AS row_count, 19 AS column_count, min_ts, max_ts, duplicate_rows::BIGINT AS duplicate_rows
FROM nulls, stats
