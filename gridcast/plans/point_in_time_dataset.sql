-- Per half-hour of the settlement calendar: what was known one hour before, and the premium that followed.
WITH calendar AS (
  SELECT strftime(d, '%Y-%m-%d') AS settlementDate, p::INTEGER AS settlementPeriod,
         timezone('UTC', d::TIMESTAMP + INTERVAL 1 MINUTE * (30 * (p - 1) - 60)) AS s
  FROM (SELECT unnest(generate_series(min(settlementDate)::DATE, max(settlementDate)::DATE, INTERVAL 1 DAY)) AS d FROM imbalance_volumes),
       range(1, 49) AS r(p)
),
dem AS (
  SELECT DISTINCT ON (startTime) startTime AS s, publishTime, transmissionSystemDemand, nationalDemand FROM demand_forecasts
  WHERE publishTime BETWEEN startTime - INTERVAL 4 HOUR AND startTime - INTERVAL 1 HOUR ORDER BY startTime, publishTime DESC
),
ind AS (
  SELECT DISTINCT ON (startTime) startTime AS s, publishTime, indicatedGeneration, indicatedImbalance FROM indicated_imbalance
  WHERE publishTime BETWEEN startTime - INTERVAL 4 HOUR AND startTime - INTERVAL 1 HOUR ORDER BY startTime, publishTime DESC
),
rec AS (
  SELECT startTime, settlementPeriod, ingest_seq, received_at, 2 * CASE WHEN isnan(netImbalanceVolume) THEN NULL ELSE netImbalanceVolume END AS v
  FROM imbalance_volumes WHERE startTime IS NOT NULL
),
past AS (
  SELECT c.s, max((rec.startTime, rec.ingest_seq)) AS k FROM calendar c JOIN rec ON rec.received_at <= c.s - INTERVAL 1 HOUR GROUP BY c.s
),
last_known AS (
  SELECT DISTINCT past.s, rec.startTime, rec.v FROM past JOIN rec ON k = (rec.startTime, rec.ingest_seq)
),
final AS (
  SELECT DISTINCT ON (startTime, settlementPeriod) startTime AS s, settlementPeriod, v FROM rec ORDER BY startTime, settlementPeriod, ingest_seq DESC
)
SELECT settlementDate, settlementPeriod, s AS valueDateTimeOffset, dem.publishTime AS demand_published, transmissionSystemDemand AS tsdf, nationalDemand AS ndf,
       ind.publishTime AS indicated_published, indicatedGeneration, indicatedImbalance, last_known.startTime AS last_start, last_known.v AS last_imbalance, final.v AS premium
FROM calendar LEFT JOIN dem USING (s) LEFT JOIN ind USING (s) LEFT JOIN last_known USING (s) LEFT JOIN final USING (s, settlementPeriod)
