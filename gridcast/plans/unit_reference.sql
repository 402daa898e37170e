-- One type per unit id, first listing wins.
SELECT nationalGridBmUnit, bmUnitType
FROM (SELECT *, row_number() OVER (PARTITION BY nationalGridBmUnit ORDER BY listing_seq) AS rn FROM bm_units)
WHERE rn = 1
