-- Adjustment volume per settlement date and period; an item id counts once; all-null totals 0.
WITH usable AS (
  SELECT CASE WHEN left(ltrim(body), 1) = '[' THEN body::JSON
              WHEN left(ltrim(body), 1) = '{' THEN json_extract(body, '$.data') END AS arr
  FROM adjustment_payloads
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
), items AS (
  SELECT unnest(from_json(arr, '[{"id":"BIGINT","settlementDate":"VARCHAR","settlementPeriod":"INTEGER","volume":"DOUBLE"}]')) AS it
  FROM usable WHERE json_type(arr) = 'ARRAY'
), one_per_id AS (
  SELECT DISTINCT it.id AS id, it.settlementDate AS settlementDate,
         it.settlementPeriod AS settlementPeriod, it.volume AS volume
  FROM items
)
SELECT settlementDate, settlementPeriod, coalesce(sum(volume), 0.0) AS totalBSAD
FROM one_per_id
WHERE settlementDate IS NOT NULL AND settlementPeriod IS NOT NULL
GROUP BY settlementDate, settlementPeriod
