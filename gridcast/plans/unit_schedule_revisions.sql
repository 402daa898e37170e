-- Per unit: minutes scheduled, submitted again and revised, and by how much.
-- WITH minutes,
levels AS (
  SELECT nationalGridBmUnit, s + j * 60 AS minute_s, record_id, CASE WHEN n = 1 THEN lf ELSE lf + (lt - lf) * j / (n - 1) END AS level FROM minutes
),
ends AS (
  SELECT nationalGridBmUnit, minute_s, count(*) AS k, list(level ORDER BY record_id)[1] AS a, list(level ORDER BY record_id DESC)[1] AS b
  FROM levels GROUP BY nationalGridBmUnit, minute_s
),
judged AS (SELECT *, k > 1 AND ((a IS NULL) <> (b IS NULL) OR coalesce(abs(b - a) > 0.000001, false)) AS revised FROM ends),
ref AS (SELECT DISTINCT ON (nationalGridBmUnit) nationalGridBmUnit, bmUnitType FROM bm_units ORDER BY nationalGridBmUnit, listing_seq)
SELECT nationalGridBmUnit, regexp_matches(coalesce(nullif(any_value(bmUnitType), ''), 'M'), '^[TEIVM]') AS is_production, count(*) AS minutes,
       count(*) FILTER (k > 1) AS resubmitted_minutes, count(*) FILTER (revised) AS revised_minutes,
       avg(b - a) FILTER (revised) AS mean_change, avg(abs(b - a)) FILTER (revised) AS mean_abs_change, max(abs(b - a)) FILTER (revised) AS max_abs_change
FROM judged LEFT JOIN ref USING (nationalGridBmUnit) GROUP BY nationalGridBmUnit
