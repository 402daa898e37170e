-- Drift of the target and every numeric column between the first 80 % of the dataset's rows and the rest.
-- WITH derived,
sides AS (
  SELECT row_number() OVER (ORDER BY valueDateTimeOffset) > floor(0.8 * count(*) OVER ()) AS recent,
         COLUMNS(* EXCLUDE (valueDateTimeOffset, settlementDate, publishTime))::DOUBLE
  FROM derived
),
cells AS (UNPIVOT sides ON COLUMNS(* EXCLUDE recent) INTO NAME column_name VALUE v),
sizes AS (SELECT count(*) FILTER (NOT recent) AS n_old, count(*) FILTER (recent) AS n_new FROM sides),
stats AS (
  SELECT column_name, avg(v) FILTER (NOT recent) AS baseline_mean, avg(v) FILTER (recent) AS recent_mean,
         stddev_samp(v) FILTER (NOT recent) AS sd, count(*) FILTER (NOT recent) AS k_old, count(*) FILTER (recent) AS k_new
  FROM cells GROUP BY column_name
),
steps AS (
  SELECT column_name, round(v, 6) AS v, count(*) FILTER (NOT recent) AS old, count(*) FILTER (recent) AS new
  FROM cells GROUP BY ALL
),
below AS (
  SELECT column_name, sum(old) OVER w AS old, sum(new) OVER w AS new FROM steps
  WINDOW w AS (PARTITION BY column_name ORDER BY v)
),
gaps AS (
  SELECT column_name, max(abs(old / nullif(k_old, 0) - new / nullif(k_new, 0))) AS ks_distance
  FROM below JOIN stats USING (column_name) GROUP BY column_name
)
SELECT column_name, baseline_mean, recent_mean, (recent_mean - baseline_mean) / nullif(sd, 0) AS mean_shift,
       100 * (n_old - k_old) / nullif(n_old, 0) AS baseline_null_pct, 100 * (n_new - k_new) / nullif(n_new, 0) AS recent_null_pct, ks_distance
FROM stats JOIN gaps USING (column_name), sizes
