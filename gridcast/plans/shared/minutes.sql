-- Minutes of all schedule segments, overlaps included: minutes.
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
)
