-- Latest indicated generation/imbalance vintage published at least one hour before each target start.
SELECT startTime AS valueDateTimeOffset, settlementPeriod, publishTime,
       indicatedGeneration, indicatedImbalance
FROM (SELECT *, row_number() OVER (PARTITION BY startTime ORDER BY publishTime DESC) AS rn
      FROM indicated_imbalance WHERE publishTime <= startTime - INTERVAL 1 HOUR)
WHERE rn = 1
