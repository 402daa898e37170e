-- 24 future timestamps: last history time + 1 hour, then every forecast step.
-- WITH derived,
diffs AS (
  SELECT epoch(valueDateTimeOffset - lag(valueDateTimeOffset) OVER (ORDER BY valueDateTimeOffset))::BIGINT AS d FROM derived
),
counts AS (SELECT d AS step_seconds, count(*) AS occurrences FROM diffs WHERE d IS NOT NULL GROUP BY d),
best AS (SELECT * FROM counts ORDER BY occurrences DESC, step_seconds LIMIT 1),
last_ts AS (SELECT max(valueDateTimeOffset) AS t FROM derived),
freq AS (SELECT CASE WHEN step_seconds <= 60 THEN 60 WHEN step_seconds <= 3600 THEN 3600 ELSE 86400 END AS f FROM best),
steps AS (SELECT unnest(range(1, 25)) AS step)
SELECT step::INTEGER AS step,
       (SELECT t FROM last_ts) + INTERVAL 1 HOUR + to_seconds(((step - 1) * (SELECT f FROM freq))::BIGINT) AS valueDateTimeOffset
FROM steps
