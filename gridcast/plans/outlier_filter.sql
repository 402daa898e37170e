-- Grid rows whose premium is within three sample standard deviations of its mean (null kept).
-- WITH derived,
span AS (SELECT min(valueDateTimeOffset) AS lo, max(valueDateTimeOffset) AS hi FROM derived),
points AS (SELECT unnest(generate_series(lo, hi, INTERVAL 30 MINUTE)) AS g FROM span),
grid AS (
  SELECT points.g AS valueDateTimeOffset, derived.* EXCLUDE (valueDateTimeOffset)
  FROM points ASOF LEFT JOIN derived ON points.g >= derived.valueDateTimeOffset
),
stats AS (SELECT avg(premium) AS m, stddev_samp(premium) AS s FROM grid)
SELECT grid.* FROM grid
WHERE premium IS NULL OR abs(premium - (SELECT m FROM stats)) <= 3 * (SELECT s FROM stats)
