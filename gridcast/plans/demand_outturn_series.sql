-- Current demand outturn per (period start, period): highest ingest_seq wins.
SELECT startTime AS valueDateTimeOffset, settlementPeriod,
       initialDemandOutturn AS indo, initialTransmissionSystemDemandOutturn AS itsdo
FROM (SELECT *, row_number() OVER (PARTITION BY startTime, settlementPeriod ORDER BY ingest_seq DESC) AS rn
      FROM demand_outturn)
WHERE rn = 1
