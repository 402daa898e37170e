-- Sine and cosine terms of hours elapsed since the first grid point.
-- WITH derived,
span AS (SELECT min(valueDateTimeOffset) AS lo, max(valueDateTimeOffset) AS hi FROM derived),
points AS (SELECT unnest(generate_series(lo, hi, INTERVAL 30 MINUTE)) AS g FROM span),
grid AS (
  SELECT points.g AS valueDateTimeOffset, derived.* EXCLUDE (valueDateTimeOffset)
  FROM points ASOF LEFT JOIN derived ON points.g >= derived.valueDateTimeOffset
),
hours AS (SELECT valueDateTimeOffset, epoch(valueDateTimeOffset - (SELECT min(valueDateTimeOffset) FROM grid)) / 3600.0 AS h FROM grid)
SELECT valueDateTimeOffset,
       sin(2 * pi() * 1 * h / 4) AS fourier_sin_4_1,
       cos(2 * pi() * 1 * h / 4) AS fourier_cos_4_1,
       sin(2 * pi() * 2 * h / 4) AS fourier_sin_4_2,
       cos(2 * pi() * 2 * h / 4) AS fourier_cos_4_2,
       sin(2 * pi() * 1 * h / 8) AS fourier_sin_8_1,
       cos(2 * pi() * 1 * h / 8) AS fourier_cos_8_1,
       sin(2 * pi() * 2 * h / 8) AS fourier_sin_8_2,
       cos(2 * pi() * 2 * h / 8) AS fourier_cos_8_2,
       sin(2 * pi() * 1 * h / 12) AS fourier_sin_12_1,
       cos(2 * pi() * 1 * h / 12) AS fourier_cos_12_1,
       sin(2 * pi() * 2 * h / 12) AS fourier_sin_12_2,
       cos(2 * pi() * 2 * h / 12) AS fourier_cos_12_2,
       sin(2 * pi() * 1 * h / 24) AS fourier_sin_24_1,
       cos(2 * pi() * 1 * h / 24) AS fourier_cos_24_1,
       sin(2 * pi() * 2 * h / 24) AS fourier_sin_24_2,
       cos(2 * pi() * 2 * h / 24) AS fourier_cos_24_2,
       sin(2 * pi() * 1 * h / 48) AS fourier_sin_48_1,
       cos(2 * pi() * 1 * h / 48) AS fourier_cos_48_1,
       sin(2 * pi() * 2 * h / 48) AS fourier_sin_48_2,
       cos(2 * pi() * 2 * h / 48) AS fourier_cos_48_2,
       sin(2 * pi() * 1 * h / 168) AS fourier_sin_168_1,
       cos(2 * pi() * 1 * h / 168) AS fourier_cos_168_1,
       sin(2 * pi() * 2 * h / 168) AS fourier_sin_168_2,
       cos(2 * pi() * 2 * h / 168) AS fourier_cos_168_2
FROM hours
