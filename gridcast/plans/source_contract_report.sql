-- Missing and invalid values of the required columns of every landed source, and how many rows they spoil.
WITH items AS (
  SELECT unnest(from_json(arr, '[{"settlementDate":"VARCHAR","settlementPeriod":"INTEGER","volume":"DOUBLE"}]')) AS it
  FROM (SELECT CASE WHEN left(ltrim(body), 1) = '[' THEN body::JSON WHEN left(ltrim(body), 1) = '{' THEN json_extract(body, '$.data') END AS arr
        FROM adjustment_payloads WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body))
  WHERE json_type(arr) = 'ARRAY'
),
cells AS (
  SELECT 'imbalance_volumes' AS source, row_number() OVER () AS id, unnest([{'c': 'startTime', 'v': startTime::VARCHAR}, {'c': 'settlementPeriod', 'v': settlementPeriod::VARCHAR},
    {'c': 'settlementDate', 'v': settlementDate}, {'c': 'netImbalanceVolume', 'v': netImbalanceVolume::VARCHAR}], recursive := true) FROM imbalance_volumes
  UNION ALL
  SELECT 'demand_forecasts', row_number() OVER (), unnest([{'c': 'startTime', 'v': startTime::VARCHAR}, {'c': 'settlementPeriod', 'v': settlementPeriod::VARCHAR}, {'c': 'publishTime', 'v': publishTime::VARCHAR},
    {'c': 'transmissionSystemDemand', 'v': transmissionSystemDemand::VARCHAR}, {'c': 'nationalDemand', 'v': nationalDemand::VARCHAR}], recursive := true) FROM demand_forecasts
  UNION ALL
  SELECT 'demand_outturn', row_number() OVER (), unnest([{'c': 'startTime', 'v': startTime::VARCHAR}, {'c': 'settlementPeriod', 'v': settlementPeriod::VARCHAR},
    {'c': 'initialDemandOutturn', 'v': initialDemandOutturn::VARCHAR}, {'c': 'initialTransmissionSystemDemandOutturn', 'v': initialTransmissionSystemDemandOutturn::VARCHAR}], recursive := true) FROM demand_outturn
  UNION ALL
  SELECT 'indicated_imbalance', row_number() OVER (), unnest([{'c': 'startTime', 'v': startTime::VARCHAR}, {'c': 'settlementPeriod', 'v': settlementPeriod::VARCHAR},
    {'c': 'indicatedGeneration', 'v': indicatedGeneration::VARCHAR}, {'c': 'indicatedImbalance', 'v': indicatedImbalance::VARCHAR}], recursive := true) FROM indicated_imbalance
  UNION ALL
  SELECT 'adjustment_payloads', row_number() OVER (), unnest([{'c': 'settlementDate', 'v': it.settlementDate}, {'c': 'settlementPeriod', 'v': it.settlementPeriod::VARCHAR}, {'c': 'volume', 'v': it.volume::VARCHAR}], recursive := true) FROM items
  UNION ALL
  SELECT 'bm_units', row_number() OVER (), unnest([{'c': 'nationalGridBmUnit', 'v': nationalGridBmUnit}, {'c': 'bmUnitType', 'v': bmUnitType}], recursive := true) FROM bm_units
  UNION ALL
  SELECT 'physical_notifications', row_number() OVER (), unnest([{'c': 'nationalGridBmUnit', 'v': nationalGridBmUnit}, {'c': 'settlementDate', 'v': settlementDate}, {'c': 'settlementPeriod', 'v': settlementPeriod::VARCHAR},
    {'c': 'timeFrom', 'v': timeFrom}, {'c': 'timeTo', 'v': timeTo}, {'c': 'levelFrom', 'v': levelFrom::VARCHAR}, {'c': 'levelTo', 'v': levelTo::VARCHAR}], recursive := true) FROM physical_notifications
),
judged AS (
  SELECT *, v IS NULL OR trim(v) = '' OR v = 'nan' AS missing,
         c IN ('timeFrom', 'timeTo') AND NOT (v IS NULL OR trim(v) = '')
         AND (NOT regexp_full_match(v, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)') OR TRY_CAST(v AS TIMESTAMPTZ) IS NULL) AS invalid
  FROM cells
),
spoiled AS (SELECT source, count(DISTINCT id) AS n FROM judged WHERE (missing OR invalid) AND c <> 'bmUnitType' GROUP BY source)
SELECT source, c AS column_name, count(*) AS rows, count(*) FILTER (missing) AS missing, count(*) FILTER (invalid) AS invalid, coalesce(any_value(n), 0) AS rejected_rows
FROM judged LEFT JOIN spoiled USING (source) GROUP BY source, c
