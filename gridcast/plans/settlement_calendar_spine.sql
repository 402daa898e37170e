-- 48 half-hour periods per settlement date over the landed imbalance dates.
WITH span AS (SELECT min(settlementDate)::DATE AS lo, max(settlementDate)::DATE AS hi FROM imbalance_volumes),
days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS d FROM span),
periods AS (SELECT d, unnest(range(1, 49)) AS p FROM days)
SELECT strftime(d, '%Y-%m-%d') AS settlementDate, p::INTEGER AS settlementPeriod,
       (d::TIMESTAMP - INTERVAL 1 HOUR + (p - 1) * INTERVAL 30 MINUTE) AT TIME ZONE 'UTC' AS valueDateTimeOffset
FROM periods
