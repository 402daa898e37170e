-- Calendar attributes of each grid point in UTC.
-- WITH derived,
span AS (SELECT min(valueDateTimeOffset) AS lo, max(valueDateTimeOffset) AS hi FROM derived),
points AS (SELECT unnest(generate_series(lo, hi, INTERVAL 30 MINUTE)) AS g FROM span),
grid AS (
  SELECT points.g AS valueDateTimeOffset, derived.* EXCLUDE (valueDateTimeOffset)
  FROM points ASOF LEFT JOIN derived ON points.g >= derived.valueDateTimeOffset
)
SELECT valueDateTimeOffset, hour(valueDateTimeOffset)::INTEGER AS hour, (isodow(valueDateTimeOffset) - 1)::INTEGER AS day_of_week,
       day(valueDateTimeOffset)::INTEGER AS day_of_month, month(valueDateTimeOffset)::INTEGER AS month,
       quarter(valueDateTimeOffset)::INTEGER AS quarter, (isodow(valueDateTimeOffset) >= 6)::INTEGER AS is_weekend,
       (day(valueDateTimeOffset) = 1)::INTEGER AS is_month_start,
       (valueDateTimeOffset::DATE = last_day(valueDateTimeOffset::DATE))::INTEGER AS is_month_end
FROM grid
