-- Half-hourly mean of the production minute totals over grid minutes in each bin.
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
