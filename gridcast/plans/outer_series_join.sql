-- Every half-hour that any source knows, with the values of all sources.
-- WITH filled,
adjusted AS (
  SELECT timezone('UTC', settlementDate::DATE + INTERVAL 1 MINUTE * (30 * (settlementPeriod - 1) - 60)) AS valueDateTimeOffset, settlementPeriod, totalBSAD
  FROM adj WHERE regexp_full_match(settlementDate, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(settlementDate AS DATE) IS NOT NULL AND settlementPeriod BETWEEN 1 AND 48
),
produced AS (
  SELECT valueDateTimeOffset, (((epoch(valueDateTimeOffset)::BIGINT + 3600) % 86400) // 1800 + 1)::INTEGER AS settlementPeriod, totalProduction FROM prod
),
keys AS (
  SELECT valueDateTimeOffset, settlementPeriod FROM imb UNION SELECT valueDateTimeOffset, settlementPeriod FROM dfc
  UNION SELECT valueDateTimeOffset, settlementPeriod FROM outt UNION SELECT valueDateTimeOffset, settlementPeriod FROM ind
  UNION SELECT valueDateTimeOffset, settlementPeriod FROM adjusted UNION SELECT valueDateTimeOffset, settlementPeriod FROM produced
)
SELECT valueDateTimeOffset, settlementPeriod,
       coalesce(imb.settlementDate, strftime(timezone('UTC', valueDateTimeOffset) + INTERVAL 1 HOUR, '%Y-%m-%d')) AS settlementDate, netImbalanceVolume,
       dfc.publishTime AS publishTime, tsdf::DOUBLE AS tsdf, ndf::DOUBLE AS ndf, indo::DOUBLE AS indo, itsdo::DOUBLE AS itsdo, ind.publishTime AS publishTime_source2,
       indicatedGeneration::DOUBLE AS indicatedGeneration, indicatedImbalance::DOUBLE AS indicatedImbalance, totalBSAD, totalProduction
FROM keys LEFT JOIN imb USING (valueDateTimeOffset, settlementPeriod) LEFT JOIN dfc USING (valueDateTimeOffset, settlementPeriod)
LEFT JOIN outt USING (valueDateTimeOffset, settlementPeriod) LEFT JOIN ind USING (valueDateTimeOffset, settlementPeriod)
LEFT JOIN adjusted USING (valueDateTimeOffset, settlementPeriod) LEFT JOIN produced USING (valueDateTimeOffset, settlementPeriod)
