-- All sources joined, in time order, short gaps filled: filled.
WITH imb AS (
  SELECT startTime AS valueDateTimeOffset, settlementDate, settlementPeriod,
         CASE WHEN isnan(netImbalanceVolume) THEN NULL ELSE netImbalanceVolume END * 2 AS netImbalanceVolume
  FROM (SELECT *, row_number() OVER (PARTITION BY startTime, settlementPeriod ORDER BY ingest_seq DESC) AS rn
        FROM imbalance_volumes WHERE startTime IS NOT NULL)
  WHERE rn = 1
),
dfc AS (
  SELECT startTime AS valueDateTimeOffset, settlementPeriod, publishTime,
         transmissionSystemDemand AS tsdf, nationalDemand AS ndf
  FROM (SELECT *, row_number() OVER (PARTITION BY startTime ORDER BY publishTime DESC) AS rn
        FROM demand_forecasts WHERE publishTime <= startTime - INTERVAL 1 HOUR)
  WHERE rn = 1
),
outt AS (
  SELECT startTime AS valueDateTimeOffset, settlementPeriod,
         initialDemandOutturn AS indo, initialTransmissionSystemDemandOutturn AS itsdo
  FROM (SELECT *, row_number() OVER (PARTITION BY startTime, settlementPeriod ORDER BY ingest_seq DESC) AS rn
        FROM demand_outturn)
  WHERE rn = 1
),
ind AS (
  SELECT startTime AS valueDateTimeOffset, settlementPeriod, publishTime,
         indicatedGeneration, indicatedImbalance
  FROM (SELECT *, row_number() OVER (PARTITION BY startTime ORDER BY publishTime DESC) AS rn
        FROM indicated_imbalance WHERE publishTime <= startTime - INTERVAL 1 HOUR)
  WHERE rn = 1
),
adj AS (
  WITH usable AS (
    SELECT CASE WHEN left(ltrim(body), 1) = '[' THEN body::JSON
                WHEN left(ltrim(body), 1) = '{' THEN json_extract(body, '$.data') END AS arr
    FROM adjustment_payloads
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
  ), items AS (
    SELECT unnest(from_json(arr, '[{"id":"BIGINT","settlementDate":"VARCHAR","settlementPeriod":"INTEGER","volume":"DOUBLE"}]')) AS it
    FROM usable WHERE json_type(arr) = 'ARRAY'
  ), one_per_id AS (
    SELECT DISTINCT it.id AS id, it.settlementDate AS settlementDate,
           it.settlementPeriod AS settlementPeriod, it.volume AS volume
    FROM items
  )
  SELECT settlementDate, settlementPeriod, coalesce(sum(volume), 0.0) AS totalBSAD
  FROM one_per_id
  WHERE settlementDate IS NOT NULL AND settlementPeriod IS NOT NULL
  GROUP BY settlementDate, settlementPeriod
),
prod AS (
  WITH dedup AS (
    SELECT min(record_id) AS record_id, nationalGridBmUnit, timeFrom, timeTo,
           CASE WHEN isnan(levelFrom) THEN NULL ELSE levelFrom END AS lf,
           CASE WHEN isnan(levelTo) THEN NULL ELSE levelTo END AS lt
    FROM physical_notifications
    GROUP BY nationalGridBmUnit, settlementDate, settlementPeriod, timeFrom, timeTo, levelFrom, levelTo
  ), parsed AS (
    SELECT record_id, nationalGridBmUnit, lf, lt,
           CASE WHEN regexp_full_match(timeFrom, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)')
                THEN TRY_CAST(timeFrom AS TIMESTAMPTZ) END AS tf,
           CASE WHEN regexp_full_match(timeTo, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)')
                THEN TRY_CAST(timeTo AS TIMESTAMPTZ) END AS tt
    FROM dedup
  ), seg AS (
    SELECT record_id, nationalGridBmUnit, lf, lt, epoch_us(tf) // 1000000 AS s,
           epoch_us(tt) // 1000000 - 60 AS e
    FROM parsed
    WHERE tf IS NOT NULL AND tt IS NOT NULL AND epoch_us(tf) % 60000000 = 0 AND epoch_us(tt) % 60000000 = 0
  ), minutes AS (
    SELECT record_id, nationalGridBmUnit, lf, lt, s, (e - s) // 60 + 1 AS n,
           unnest(range(0, (e - s) // 60 + 1)) AS j
    FROM seg WHERE e >= s
  ), ranked AS (
    SELECT nationalGridBmUnit, s + j * 60 AS minute_s,
           CASE WHEN n = 1 THEN lf ELSE lf + (lt - lf) * j / (n - 1) END AS level,
           row_number() OVER (PARTITION BY nationalGridBmUnit, s + j * 60 ORDER BY record_id DESC) AS rn
    FROM minutes
  ), levels AS (
    SELECT nationalGridBmUnit, minute_s, level FROM ranked WHERE rn = 1
  ), ref AS (
    SELECT nationalGridBmUnit, bmUnitType
    FROM (SELECT *, row_number() OVER (PARTITION BY nationalGridBmUnit ORDER BY listing_seq) AS rn FROM bm_units)
    WHERE rn = 1
  ), flags AS (
    SELECT u.nationalGridBmUnit,
           CASE WHEN r.bmUnitType IS NULL OR r.bmUnitType = '' THEN 'M' ELSE r.bmUnitType END AS unitType
    FROM (SELECT DISTINCT nationalGridBmUnit FROM physical_notifications) u
    LEFT JOIN ref r ON u.nationalGridBmUnit = r.nationalGridBmUnit
  ), production AS (
    SELECT nationalGridBmUnit FROM flags
    WHERE starts_with(unitType, 'T') OR starts_with(unitType, 'E') OR starts_with(unitType, 'I')
       OR starts_with(unitType, 'V') OR starts_with(unitType, 'M')
  ), grid AS (
    SELECT unnest(range(min(minute_s), max(minute_s) + 60, 60)) AS minute_s FROM levels
  ), sums AS (
    SELECT minute_s, sum(level) AS total FROM levels
    WHERE nationalGridBmUnit IN (SELECT nationalGridBmUnit FROM production)
    GROUP BY minute_s
  ), totals AS (
    SELECT g.minute_s, coalesce(s.total, 0.0) AS totalProduction
    FROM grid g LEFT JOIN sums s ON g.minute_s = s.minute_s
  )
  SELECT to_timestamp(minute_s - minute_s % 1800) AS valueDateTimeOffset, avg(totalProduction) AS totalProduction FROM totals GROUP BY 1
),
joined AS (
  SELECT imb.valueDateTimeOffset, imb.settlementDate, imb.settlementPeriod, imb.netImbalanceVolume,
         dfc.publishTime, dfc.tsdf::DOUBLE AS tsdf, dfc.ndf::DOUBLE AS ndf,
         outt.indo::DOUBLE AS indo, outt.itsdo::DOUBLE AS itsdo,
         ind.indicatedGeneration::DOUBLE AS indicatedGeneration, ind.indicatedImbalance::DOUBLE AS indicatedImbalance,
         adj.totalBSAD, prod.totalProduction
  FROM imb
  LEFT JOIN dfc ON imb.valueDateTimeOffset = dfc.valueDateTimeOffset AND imb.settlementPeriod = dfc.settlementPeriod
  LEFT JOIN outt ON imb.valueDateTimeOffset = outt.valueDateTimeOffset AND imb.settlementPeriod = outt.settlementPeriod
  LEFT JOIN ind ON imb.valueDateTimeOffset = ind.valueDateTimeOffset AND imb.settlementPeriod = ind.settlementPeriod
  LEFT JOIN adj ON imb.settlementDate = adj.settlementDate AND imb.settlementPeriod = adj.settlementPeriod
  LEFT JOIN prod ON imb.valueDateTimeOffset = prod.valueDateTimeOffset
),
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY valueDateTimeOffset ORDER BY settlementPeriod DESC) AS rn
                 FROM joined WHERE valueDateTimeOffset IS NOT NULL) WHERE rn = 1
),
filled AS (
  SELECT valueDateTimeOffset, settlementDate, settlementPeriod, netImbalanceVolume, publishTime,
         last_value(tsdf IGNORE NULLS) OVER w AS tsdf, last_value(ndf IGNORE NULLS) OVER w AS ndf,
         last_value(indo IGNORE NULLS) OVER w AS indo, last_value(itsdo IGNORE NULLS) OVER w AS itsdo,
         last_value(indicatedGeneration IGNORE NULLS) OVER w AS indicatedGeneration,
         last_value(indicatedImbalance IGNORE NULLS) OVER w AS indicatedImbalance,
         totalBSAD, totalProduction
  FROM one
  WINDOW w AS (ORDER BY valueDateTimeOffset ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
