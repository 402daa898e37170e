-- Scheduled units with their listed type ('M' when unlisted or blank) and production flag.
WITH ref AS (
  SELECT nationalGridBmUnit, bmUnitType
  FROM (SELECT *, row_number() OVER (PARTITION BY nationalGridBmUnit ORDER BY listing_seq) AS rn FROM bm_units)
  WHERE rn = 1
), units AS (SELECT DISTINCT nationalGridBmUnit FROM physical_notifications),
typed AS (
  SELECT u.nationalGridBmUnit,
         CASE WHEN r.bmUnitType IS NULL OR r.bmUnitType = '' THEN 'M' ELSE r.bmUnitType END AS unitType
  FROM units u LEFT JOIN ref r ON u.nationalGridBmUnit = r.nationalGridBmUnit
)
SELECT nationalGridBmUnit, unitType,
       (starts_with(unitType, 'T') OR starts_with(unitType, 'E') OR starts_with(unitType, 'I')
        OR starts_with(unitType, 'V') OR starts_with(unitType, 'M')) AS is_production
FROM typed
