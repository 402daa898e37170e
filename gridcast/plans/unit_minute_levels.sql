-- Per-minute level of every unit: linear ramps, later record owns overlapping minutes.
-- WITH minutes, ranked AS (
  SELECT nationalGridBmUnit, s + j * 60 AS minute_s,
         CASE WHEN n = 1 THEN lf ELSE lf + (lt - lf) * j / (n - 1) END AS level,
         row_number() OVER (PARTITION BY nationalGridBmUnit, s + j * 60 ORDER BY record_id DESC) AS rn
  FROM minutes
), levels AS (
  SELECT nationalGridBmUnit, minute_s, level FROM ranked WHERE rn = 1
)
SELECT nationalGridBmUnit, to_timestamp(minute_s) AS minute, level FROM levels
